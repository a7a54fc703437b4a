"""Rule set files in JSON, as users write them.

A file holds one rule set: name, description, data_source and rules. Files
are read with a declared schema that simply leaves ``data_source`` out, so
connection settings and passwords are never read into Spark at all. Each
rule's ``parameters`` object is declared as a string, which Spark's JSON
reader fills with the object's JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_FILE_SCHEMA = (
    "name string, description string, "
    "rules array<struct<id: string, rule_id: string, name: string, rule_name: string, description: string, "
    "rule_type: string, type: string, table: string, table_name: string, target_column: string, "
    "parameters: string, severity: string, enabled: boolean, created_by: string, created_at: string>>"
)

RULE_COLUMNS = ["rule_id", "rule_set", "rule_name", "rule_type", "table_name", "target_column", "parameters",
                "severity", "enabled"]


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per rule of every rule set file under ``path``.

    rule_type comes from ``rule_type``, else ``type``; severity defaults to
    error and enabled to true; rule_set is the file's set name. A file that is
    no JSON, or holds a value of another type, stops the read with an error
    that names it.
    """
    sets = spark.read.schema(RULE_FILE_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)
    rules = sets.select(F.col("name").alias("rule_set"), F.explode("rules").alias("r"))
    r = F.col("r")
    return rules.select(
        F.coalesce(r["id"], r["rule_id"]).alias("rule_id"),
        "rule_set",
        F.coalesce(r["name"], r["rule_name"]).alias("rule_name"),
        F.coalesce(r["rule_type"], r["type"]).alias("rule_type"),
        F.coalesce(r["table"], r["table_name"]).alias("table_name"),
        r["target_column"].alias("target_column"),
        F.coalesce(r["parameters"], F.lit("{}")).alias("parameters"),
        F.coalesce(r["severity"], F.lit("error")).alias("severity"),
        F.coalesce(r["enabled"], F.lit(True)).alias("enabled"),
    )
