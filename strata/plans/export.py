"""A copy of the warehouse that can be shared: personal columns masked, free texts redacted."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.governance import MASKS, PII_REGISTRY, REDACTION, TEXT_PII_PATTERNS
from strata.session import together, work_path
from strata.sources.control import GateFailure, new_run_id, publish
from strata.sources.tables import WAREHOUSE_TABLES, Sources


def mask_of(column: str) -> str | None:
    """The kind of personal data to mask in a column of this name, or None."""
    name = column.strip().lower()
    key = next((k for k, *_ in PII_REGISTRY if k == name), None) or next((k for k, *_ in PII_REGISTRY if k in name), None)
    return key if key in MASKS else None


def redacted(text: Column) -> Column:
    """A text with every e-mail address, tax and phone number replaced."""
    return reduce(lambda t, p: F.regexp_replace(t, p[1], REDACTION), TEXT_PII_PATTERNS, text)


def write_copy(name: str, table: DataFrame, path: str) -> list[tuple]:
    """Write the masked copy of a table; returns (table, column, rule, rows, changed values) per text column.

    Changes are counted while the copy is written.
    """
    texts = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
    clean = {c: MASKS[mask_of(c)](F.col(c)) if mask_of(c) else redacted(F.col(c)) for c in texts}
    seen = Observation()
    table.select("*", F.struct(*[clean.get(c, F.col(c)).alias(c) for c in table.columns]).alias("_copy")).observe(
        seen, F.count("*").alias("rows"), *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_copy.{c}"))).alias(f"changed_{c}") for c in texts]) \
        .select("_copy.*").write.parquet(path)
    return [(name, c, "mask" if mask_of(c) else "redact", seen.get["rows"], seen.get[f"changed_{c}"]) for c in texts]


def leaks(copy: DataFrame) -> int:
    """Rows of a written copy whose redacted columns still hold something to redact."""
    found = [F.col(f.name).rlike(p) for f in copy.schema.fields if f.dataType.simpleString() == "string" and not mask_of(f.name)
             for _, p in TEXT_PII_PATTERNS]
    return copy.where(reduce(lambda a, b: a | b, found, F.lit(False))).count()


def export_masked(spark: SparkSession, tables: dict[str, DataFrame], root: str | None = None) -> DataFrame:
    """Copy ``tables``, check the copies and publish them together as the area ``shared``.

    If one copy still holds personal data in its texts, none is published.
    """
    paths = {name: work_path(spark, "shared", name) for name in tables}
    report = together([partial(write_copy, name, table, paths[name]) for name, table in tables.items()])
    found = together([lambda path=path: leaks(spark.read.parquet(path)) for path in paths.values()])
    bad = [f"{name} ({n} rows)" for name, n in zip(paths, found) if n]
    if bad:
        raise GateFailure(f"personal data left in {', '.join(bad)}")
    publish(spark, "shared", paths, new_run_id(), root)
    return spark.createDataFrame([row for rows in report for row in rows],
                                 "table_name string, column_name string, rule string, row_count long, changed_values long")


def masked_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a shareable copy of the warehouse and report what was changed where."""
    s = Sources(spark, source_dir)
    return export_masked(spark, {name: s.table(name) for name in WAREHOUSE_TABLES}, work_path(spark, "control"))
