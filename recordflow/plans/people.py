"""Jobs over ``name,age`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.parsing import parse_people
from recordflow.operators.relational import filter_rows, relabel_when
from recordflow.plans.tables import table
from recordflow.sources.records import PERSON_SCHEMA, register_table
from recordflow.workspace import run_folder

PEOPLE_SQL = """
WITH s AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM person_lines)
SELECT TRY_CAST(f[2] AS INTEGER) AS age, f[1] AS name
FROM s
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
"""

PEOPLE_AGE_FILTER_SQL = f"SELECT age, name FROM ({PEOPLE_SQL}) WHERE age > 1"

PEOPLE_CHILD_RELABEL_SQL = f"SELECT age, CASE WHEN age < 6 THEN 'child' ELSE name END AS name FROM ({PEOPLE_SQL})"

REJECTED_PEOPLE_SQL = """
WITH s AS (SELECT line_id, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM person_lines)
SELECT line_id, value FROM s
WHERE (len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) IS NOT TRUE
"""

PERSON_MAX_AGE_BY_NAME_SQL = f"SELECT name, max(age) AS max_age FROM ({PEOPLE_SQL}) GROUP BY name"


def parsed_people(spark: SparkSession, folder: str) -> DataFrame:
    """All person lines with ``age``, ``name`` and ``valid``."""
    return parse_people(table(spark, folder, "person_lines").select("line_id", "value"), "value")


def people(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that parse, as ``age int, name string``."""
    return parsed_people(spark, folder).where(F.col("valid")).select(
        F.col("age").cast("int").alias("age"), F.col("name")
    )


def rejected_people(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that can't be read as a person, unchanged, so that they can be corrected."""
    return parsed_people(spark, folder).where(~F.col("valid")).select("line_id", "value")


def people_age_filter(spark: SparkSession, folder: str, min_age_exclusive: int = 1) -> DataFrame:
    """People older than ``min_age_exclusive``.

    Lines that do not parse go to a reject output with their ``line_id``.
    """
    rejected_people(spark, folder).write.parquet(f"{run_folder(spark, 'people-age-filter')}/rejects")
    return filter_rows(people(spark, folder), F.col("age") > F.lit(min_age_exclusive))


def people_child_relabel(spark: SparkSession, folder: str, under: int = 6) -> DataFrame:
    """Everyone younger than ``under`` renamed ``child``."""
    return relabel_when(people(spark, folder), "name", F.col("age") < F.lit(under), "child")


def people_records_table(spark: SparkSession, folder: str, view: str = "person") -> DataFrame:
    """Parsed people registered for SQL as ``view``; returns ``select * from view``.

    The rows stay distributed; the columns follow the person schema
    (alphabetical, ``age`` then ``name``) and every registered row has an age.
    """
    names = [f.name for f in PERSON_SCHEMA.fields]
    register_table(people(spark, folder).select(*names), view)
    return spark.sql(f"SELECT * FROM {view}")


def person_max_age_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Highest age recorded per name (names compare exactly)."""
    return people(spark, folder).groupBy("name").agg(F.max("age").alias("max_age"))
