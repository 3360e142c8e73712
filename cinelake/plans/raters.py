"""Jobs over the raters table: cleaning, quality flags, constraints and merges."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import storage, tables
from cinelake.functions import text as T
from cinelake.operators import history, merge, prepare, relational
from cinelake.sources import constraints, delimited, files
from cinelake.sources import tables as versioned

RATER_COLUMNS = ["id_user", "age", "gender", "occupation", "zip_code"]
# Declared limits of the raters table: key, NOT NULL columns, string lengths.
RATER_KEY = ["id_user"]
RATER_NOT_NULL = ["age", "gender", "occupation", "zip_code"]
RATER_MAX_LENGTHS = {"gender": 1, "occupation": 13, "zip_code": 5}
# How the text columns of each table are cleaned for export.  Links are not folded, so that they stay valid.
EXPORT_RULES = {
    "raters": {
        "gender": ["trim", "fold_accents", "upper", "escape_xml"],
        "occupation": ["trim", "fold_accents", "lower", "escape_xml"],
        "zip_code": ["trim", "fold_accents", "escape_xml"],
    },
    "movies": {
        "title": ["trim", "fold_accents", "escape_xml"],
        "release_date": ["trim", "fold_accents", "escape_xml"],
        "video_release_date": ["trim", "fold_accents", "escape_xml"],
        "imdb_url": ["trim", "escape_xml"],
    },
}
TABLE_KEYS = {"raters": "id_user", "movies": "id_movie"}


def _raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "raters").select(*RATER_COLUMNS)


def clean_raters(raters: DataFrame) -> DataFrame:
    """Trim control characters and spaces, upper-case gender, lower-case occupation."""
    return raters.select(
        "id_user",
        "age",
        F.upper(T.trim_control("gender")).alias("gender"),
        F.lower(T.trim_control("occupation")).alias("occupation"),
        T.trim_control("zip_code").alias("zip_code"),
    )


def clean_rater_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raters with standardised gender, occupation and zip code text."""
    return clean_raters(_raters(spark, data_dir))


def text_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality columns per rater row: nulls, letters, digits, lengths, positions, counts."""
    r = _raters(spark, data_dir)
    return r.select(
        "id_user",
        F.col("age").isNull().alias("age_missing"),
        T.is_all_letters("occupation").alias("occupation_alpha"),
        T.digits_only_flag("zip_code").alias("zip_digits"),
        T.length_or_minus_one("zip_code").alias("zip_length"),
        T.index_of("occupation", " ").alias("space_index"),
        T.count_occurrences(F.lower(F.col("occupation")), "er").alias("er_count"),
        T.chars_sorted("gender").alias("gender_sorted"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the raters' declared key, NOT NULL and length constraints."""
    return constraints.constraint_violations(
        _raters(spark, data_dir), RATER_KEY, RATER_NOT_NULL, RATER_MAX_LENGTHS
    )


def constrained_raters_job(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load raters into ``target`` only if they satisfy the declared constraints."""
    return constraints.load_constrained(
        _raters(spark, data_dir), target, RATER_KEY, RATER_NOT_NULL, RATER_MAX_LENGTHS
    )


def distinct_csv_values_of(spark: SparkSession, raters: DataFrame, csv_path: str) -> DataFrame:
    """Export raters as CSV with a header, read it back inferring types, list values."""
    files.write_csv(raters, csv_path)
    texts = [F.coalesce(F.col(name).rlike(r"[\r\n]"), F.lit(False)) for name, kind in raters.dtypes if kind == "string"]
    broken = bool(texts) and not raters.where(reduce(or_, texts)).isEmpty()
    back = files.read_csv(spark, csv_path, header=True, infer=True, line_breaks=broken)
    return relational.distinct_values(back, "occupation", "gender")


def distinct_csv_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (occupation, gender) after a CSV round trip of the raters table."""
    path = storage.run_dir(spark, "raters-csv")
    return distinct_csv_values_of(spark, _raters(spark, data_dir), path)


def selected_columns(raters: DataFrame) -> DataFrame:
    """Raters in the raters schema with only id_user and occupation copied."""
    return relational.insert_columns(raters, ["id_user", "occupation"], raters.schema)


def insert_selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the column-selective insert appends: id_user and occupation, rest null."""
    return selected_columns(_raters(spark, data_dir))


def insert_selected_columns_job(raters: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Append (or overwrite) the column-selective copy into the table at ``target``."""
    out = selected_columns(raters)
    relational.write_table(out, target, mode)
    return out


def prepare_rater_text(
    spark: SparkSession, data_dir: str, rules: dict[str, dict[str, list]] = EXPORT_RULES
) -> DataFrame:
    """Every text value of raters and movies, cleaned for export by the rules of its column."""
    parts = []
    for table, steps in rules.items():
        cleaned = prepare.clean_text(tables.load(spark, data_dir, table), steps)
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("clean_text")) for c in steps])
        parts.append(cleaned.select(F.lit(table).alias("table_name"), F.col(TABLE_KEYS[table]).alias("row_id"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


def prepare_rater_text_job(
    spark: SparkSession, data_dir: str, target: str, rules: dict[str, dict[str, list]] = EXPORT_RULES
) -> None:
    """Write the cleaned tables, with all their columns, to folders of their names under ``target``."""
    for table, steps in rules.items():
        prepare.clean_text(tables.load(spark, data_dir, table), steps).write.parquet(f"{target}/{table}")


# ------------------------------------------------------------------------ merges


def _delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted delivered users, exact duplicate rows reduced to one."""
    lines = tables.load(spark, data_dir, "raw_lines")
    return delimited.accepted(lines, delimited.USERS).distinct()


def merge_insert_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters plus the delivered users whose key the raters table lacks."""
    return merge.merge_insert(_raters(spark, data_dir), _delivery(spark, data_dir), RATER_KEY)


def merge_update_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters with matched rows updated from the delivered users; none added."""
    return merge.merge_update(_raters(spark, data_dir), _delivery(spark, data_dir), RATER_KEY)


def merge_upsert_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters updated from matched delivered users plus the unmatched users inserted."""
    return merge.merge_upsert(_raters(spark, data_dir), _delivery(spark, data_dir), RATER_KEY)


def merge_raters_job(raters_root: str, delivery: DataFrame, spark: SparkSession, kind: str = "upsert") -> str:
    """Merge a delivery into the current raters version and write the next version."""
    current = versioned.read_current(spark, raters_root)
    merged = {
        "insert": merge.merge_insert,
        "update": merge.merge_update,
        "upsert": merge.merge_upsert,
    }[kind](current, delivery, RATER_KEY)
    return versioned.write_version(merged, raters_root)


def rater_history_job(
    spark: SparkSession, history_root: str, delivery: DataFrame, delivered_on: date, raters: DataFrame | None = None
) -> DataFrame:
    """Apply delivered users to the history table at ``history_root`` and return its rows.

    ``raters`` starts the history where the table has no version yet.  If source
    rows conflict, the job fails and the table stays as it was.
    """
    started = raters is None or versioned.current_version(spark, history_root) is not None
    known = versioned.read_current(spark, history_root) if started else history.start_history(raters)
    versioned.write_version(history.apply_changes(known, delivery, "id_user", delivered_on), history_root)
    return versioned.read_current(spark, history_root)


def keep_rater_history(spark: SparkSession, data_dir: str, delivered_on: date = date(2026, 1, 1)) -> DataFrame:
    """All versions of the raters after the delivered users, so that old ratings keep the rater data of their time."""
    root = storage.run_dir(spark, "rater-history")
    return rater_history_job(spark, root, _delivery(spark, data_dir), delivered_on, _raters(spark, data_dir))


# --------------------------------------------------------- reference SQL (DuckDB)

_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

CLEAN_RATER_FIELDS_SQL = f"""
SELECT id_user, age, upper({_TRIM.format(c='gender')}) AS gender,
       lower({_TRIM.format(c='occupation')}) AS occupation, {_TRIM.format(c='zip_code')} AS zip_code
FROM raters
"""

TEXT_QUALITY_FLAGS_SQL = """
SELECT id_user,
       age IS NULL AS age_missing,
       coalesce(regexp_full_match(occupation, '\\p{L}*'), false) AS occupation_alpha,
       CASE WHEN coalesce(regexp_full_match(zip_code, '[0-9]+'), false) THEN 1 ELSE 0 END AS zip_digits,
       CAST(coalesce(length(zip_code), -1) AS INTEGER) AS zip_length,
       CAST(coalesce(instr(occupation, ' ') - 1, -1) AS INTEGER) AS space_index,
       CAST(coalesce((length(lower(occupation)) - length(replace(lower(occupation), 'er', ''))) // 2, 0) AS INTEGER) AS er_count,
       coalesce(array_to_string(list_sort(string_split(gender, '')), '') = gender, false) AS gender_sorted
FROM raters
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'not_null' AS rule, 'id_user' AS column_name, count(*) FILTER (WHERE id_user IS NULL) AS violations FROM raters
UNION ALL SELECT 'not_null', 'age', count(*) FILTER (WHERE age IS NULL) FROM raters
UNION ALL SELECT 'not_null', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM raters
UNION ALL SELECT 'not_null', 'occupation', count(*) FILTER (WHERE occupation IS NULL) FROM raters
UNION ALL SELECT 'not_null', 'zip_code', count(*) FILTER (WHERE zip_code IS NULL) FROM raters
UNION ALL SELECT 'primary_key', 'id_user', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM raters WHERE id_user IS NOT NULL GROUP BY id_user HAVING count(*) > 1)
UNION ALL SELECT 'max_length', 'gender', count(*) FILTER (WHERE length(gender) > 1) FROM raters
UNION ALL SELECT 'max_length', 'occupation', count(*) FILTER (WHERE length(occupation) > 13) FROM raters
UNION ALL SELECT 'max_length', 'zip_code', count(*) FILTER (WHERE length(zip_code) > 5) FROM raters
"""

DISTINCT_CSV_VALUES_SQL = "SELECT DISTINCT occupation, gender FROM raters"

INSERT_SELECTED_COLUMNS_SQL = """
SELECT id_user, CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS gender, occupation,
       CAST(NULL AS VARCHAR) AS zip_code
FROM raters
"""

_DELIVERY_CTE = """
l AS (SELECT regexp_replace(line, '\\r$', '') AS t FROM raw_lines WHERE starts_with(file, 'users_')),
p AS (SELECT string_split(t, '|') AS f FROM l WHERE t <> ''),
s AS (SELECT DISTINCT CASE WHEN f[1] = '' THEN NULL ELSE TRY_CAST(f[1] AS BIGINT) END AS id_user,
             TRY_CAST(f[2] AS INTEGER) AS age, f[3] AS gender, f[4] AS occupation, f[5] AS zip_code
      FROM p
      WHERE len(f) >= 5
        AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
        AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)
"""

MERGE_INSERT_RATERS_SQL = "WITH " + _DELIVERY_CTE + """
SELECT id_user, age, gender, occupation, zip_code FROM raters
UNION ALL
SELECT s.* FROM s
WHERE s.id_user IS NULL OR NOT EXISTS (SELECT 1 FROM raters t WHERE t.id_user = s.id_user)
"""

MERGE_UPDATE_RATERS_SQL = "WITH " + _DELIVERY_CTE + """
SELECT t.id_user,
       CASE WHEN s.id_user IS NOT NULL THEN s.age ELSE t.age END AS age,
       CASE WHEN s.id_user IS NOT NULL THEN s.gender ELSE t.gender END AS gender,
       CASE WHEN s.id_user IS NOT NULL THEN s.occupation ELSE t.occupation END AS occupation,
       CASE WHEN s.id_user IS NOT NULL THEN s.zip_code ELSE t.zip_code END AS zip_code
FROM raters t LEFT JOIN s ON s.id_user = t.id_user
"""

MERGE_UPSERT_RATERS_SQL = "WITH " + _DELIVERY_CTE + """
SELECT t.id_user,
       CASE WHEN s.id_user IS NOT NULL THEN s.age ELSE t.age END AS age,
       CASE WHEN s.id_user IS NOT NULL THEN s.gender ELSE t.gender END AS gender,
       CASE WHEN s.id_user IS NOT NULL THEN s.occupation ELSE t.occupation END AS occupation,
       CASE WHEN s.id_user IS NOT NULL THEN s.zip_code ELSE t.zip_code END AS zip_code
FROM raters t LEFT JOIN s ON s.id_user = t.id_user
UNION ALL
SELECT s.* FROM s
WHERE s.id_user IS NULL OR NOT EXISTS (SELECT 1 FROM raters t WHERE t.id_user = s.id_user)
"""

KEEP_RATER_HISTORY_SQL = "WITH " + _DELIVERY_CTE + """,
old AS (SELECT DISTINCT id_user, age, gender, occupation, zip_code FROM raters),
changed AS (SELECT s.* FROM s JOIN old USING (id_user)
            WHERE (s.age, s.gender, s.occupation, s.zip_code) IS DISTINCT FROM (old.age, old.gender, old.occupation, old.zip_code))
SELECT old.*, NULL::DATE AS valid_from, CASE WHEN c.id_user IS NOT NULL THEN DATE '2026-01-01' END AS valid_to, c.id_user IS NULL AS is_current
FROM old LEFT JOIN changed c ON c.id_user = old.id_user
UNION ALL
SELECT s.*, DATE '2026-01-01', NULL, true FROM s
WHERE id_user IN (SELECT id_user FROM changed) OR id_user IS NOT NULL AND id_user NOT IN (SELECT id_user FROM old)
"""

_STEPS = {
    "trim": _TRIM,
    "fold_accents": "translate(replace(replace({c}, 'Æ', 'AE'), 'æ', 'ae'), '" + T.FOLD_FROM + "', '" + T.FOLD_TO + "')",
    "upper": "upper({c})",
    "lower": "lower({c})",
    "escape_xml": """CASE WHEN starts_with({c}, '<![CDATA[') AND ends_with({c}, ']]>') THEN {c}
        ELSE replace(replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                     '''', '&apos;'), '"', '&quot;') END""",
}


def _cleaned_sql(column: str, steps: list[str]) -> str:
    """The value of a column after its cleaning steps."""
    return reduce(lambda value, step: _STEPS[step].replace("{c}", value), steps, column)


PREPARE_RATER_TEXT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {TABLE_KEYS[table]} AS row_id, '{c}' AS column_name, {_cleaned_sql(c, steps)} AS clean_text"
    f" FROM {table}"
    for table, columns in EXPORT_RULES.items() for c, steps in columns.items()
)
