"""Merchant KYC screening: typed profiles, email validation, the review queue, risk
statistics and the riskiest city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import contains_at_sign, parse_date, strict_email, trim_spaces
from fieldbook.operators import best_row, connected_components, latest_per_key, single_row
from fieldbook.session import cut_lineage, use_utc
from fieldbook.sources import RawTables, read_raw, write_table

REVIEW_STATUSES = ("PENDING", "REVIEW")
REVIEW_MIN_SCORE = 40
REVIEW_MAX_SCORE = 80


def load_profiles(spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """Merchant profiles read with their declared schema; ``onboarding_date`` parsed from
    yyyy-MM-dd text, with impossible dates and other layouts giving NULL (``strict``: failing)."""
    use_utc(spark)
    raw = read_raw(spark, tables, "merchants", fmt, strict)
    return raw.withColumn("onboarding_date", parse_date("onboarding_date", strict=strict))


def valid_emails(df: DataFrame, strict: bool = True, pattern: str | None = None) -> DataFrame:
    """Profiles whose space-trimmed email is valid; ``email`` holds the trimmed value.

    strict: the email matches ``.+@.+\\..+``; otherwise it need only contain '@'. A
    ``pattern`` (Java regular expression) replaces both rules; the email must still be
    non-empty.
    """
    trimmed = df.withColumn("email", trim_spaces("email"))
    email = F.col("email")
    if pattern is not None:
        rule = email.isNotNull() & (email != "") & email.rlike(pattern)
    else:
        rule = strict_email("email") if strict else contains_at_sign("email")
    return trimmed.filter(rule)


def review_queue(df: DataFrame, min_score: int = REVIEW_MIN_SCORE, max_score: int = REVIEW_MAX_SCORE) -> DataFrame:
    """Profiles awaiting review with a risk score in [min_score, max_score]."""
    return df.filter(
        F.col("risk_score").between(min_score, max_score) & F.col("kyc_status").isin(*REVIEW_STATUSES)
    )


def risk_statistics(df: DataFrame) -> DataFrame:
    """One row: min, max and mean risk score and the number of scored rows."""
    return df.agg(
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
        F.avg("risk_score").alias("avg_score"),
        F.count("risk_score").alias("total_customers"),
    )


def riskiest_city(df: DataFrame, require_both: bool = True) -> DataFrame:
    """The city with the highest mean risk score, ties to the first city by byte order.

    require_both: use rows with both city and score; otherwise rows with either, so the
    NULL city can win and a group without scores ranks last. ('', 0.0) if no row qualifies.
    """
    city, score = F.col("city"), F.col("risk_score")
    keep = (city.isNotNull() & score.isNotNull()) if require_both else (city.isNotNull() | score.isNotNull())
    means = df.filter(keep).groupBy("city").agg(F.avg("risk_score").alias("average_risk"))
    best = best_row(means, [F.col("average_risk").desc_nulls_last(), F.col("city").asc_nulls_first()])
    return single_row(best, {"city": "", "average_risk": 0.0})


def current_profiles(df: DataFrame) -> DataFrame:
    """One profile per merchant_id: the latest onboarding (NULL date oldest); a
    re-onboarding on the same day keeps the highest risk score, then the remaining columns
    decide, so the choice is deterministic and exact repeats collapse to one row."""
    order = [
        F.col("onboarding_date").desc_nulls_last(), F.col("risk_score").desc_nulls_last(),
        F.col("city").asc_nulls_last(), F.col("merchant_name").asc_nulls_last(),
        F.col("email").asc_nulls_last(), F.col("kyc_status").asc_nulls_last(),
    ]
    return latest_per_key(df, ["merchant_id"], order, "__pos").drop("__pos")


def linked_merchants(profiles: DataFrame) -> DataFrame:
    """Merchants that are connected to others, one row each: ``group_id`` (the smallest merchant
    id of the group), ``group_size``, and the merchant's own shared ``emails`` and ``premises``.

    Profiles hold no phones, payout accounts or addresses. Two merchants are linked if any of
    their profiles, older ones included, have the same email (case and outer blanks aside) or the
    same name in the same city, and connected if a chain of links leads from one to the other.
    Each shared value links its merchants to the first of them, so a value that very many share
    costs one row per merchant.
    """

    def plain(name: str) -> Column:
        return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))

    email, name, city = plain("email"), plain("merchant_name"), plain("city")
    shared = profiles.select(
        "merchant_id",
        F.inline(F.array(
            F.struct(F.lit("email").alias("kind"), F.when(email.contains("@"), email).alias("value")),
            F.struct(F.lit("premises").alias("kind"), F.when((name != "") & (city != ""), F.concat_ws("\t", name, city)).alias("value")),
        )),
    ).filter(F.col("merchant_id").isNotNull() & F.col("value").isNotNull()).distinct()
    first = shared.groupBy("kind", "value").agg(F.min("merchant_id").alias("first"), F.max("merchant_id").alias("last"))
    links = cut_lineage(shared.join(cut_lineage(first.filter("first < last")), ["kind", "value"]))
    groups = connected_components(links.select(F.col("merchant_id").alias("a"), F.col("first").alias("b")))
    values = links.groupBy("merchant_id").agg(
        *(F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("value")))).alias(column)
          for kind, column in (("email", "emails"), ("premises", "premises")))
    )
    members = values.join(groups.withColumnRenamed("node", "merchant_id"), "merchant_id", "left").select(
        "merchant_id", F.coalesce("component", "merchant_id").alias("group_id"), "emails", "premises"
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("merchant_id", "group_id", "group_size", "emails", "premises")


# ---------------------------------------------------------------- jobs


def kyc_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_profiles(spark, base_dir)


def screening_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid-email profiles in the review queue (not yet published)."""
    return review_queue(valid_emails(load_profiles(spark, base_dir)))


def publish_screening_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screen profiles end to end and publish the review queue as ``kyc_review_queue``."""
    return write_table(screening_queue(spark, base_dir), "kyc_review_queue")


def strict_email_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with a valid email by the strict rule (no status or score filter)."""
    return valid_emails(load_profiles(spark, base_dir), strict=True)


def review_queue_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles awaiting review with mid-range risk, before any email check."""
    return review_queue(load_profiles(spark, base_dir))


def loose_email_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_emails(load_profiles(spark, base_dir), strict=False)


def current_profile_per_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_profiles(load_profiles(spark, base_dir))


def linked_merchant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return linked_merchants(load_profiles(spark, base_dir))


def risk_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk_statistics(load_profiles(spark, base_dir))


def riskiest_city_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return riskiest_city(load_profiles(spark, base_dir), require_both=True)


def riskiest_city_loose(spark: SparkSession, base_dir: str) -> DataFrame:
    return riskiest_city(load_profiles(spark, base_dir), require_both=False)


# ---------------------------------------------------------------- reference SQL

TYPED_PROFILES_SQL = """
SELECT merchant_id, merchant_name, email, city, risk_score, kyc_status,
       CAST(try_strptime(onboarding_date, '%Y-%m-%d') AS DATE) AS onboarding_date
FROM merchants
"""

SCREENING_QUEUE_SQL = f"""
WITH p AS ({TYPED_PROFILES_SQL}),
e AS (SELECT * REPLACE (trim(email, ' ') AS email) FROM p)
SELECT * FROM e
WHERE email IS NOT NULL AND email <> '' AND regexp_matches(email, '(?s)^.+@.+\\..+$')
  AND risk_score BETWEEN 40 AND 80 AND kyc_status IN ('PENDING', 'REVIEW')
"""

LOOSE_EMAIL_SQL = f"""
WITH p AS ({TYPED_PROFILES_SQL}),
e AS (SELECT * REPLACE (trim(email, ' ') AS email) FROM p)
SELECT * FROM e WHERE email IS NOT NULL AND email <> '' AND contains(email, '@')
"""

RISK_STATS_SQL = """
SELECT MIN(risk_score) AS min_score, MAX(risk_score) AS max_score,
       AVG(risk_score) AS avg_score, COUNT(risk_score) AS total_customers
FROM merchants
"""

RISKIEST_CITY_SQL = """
WITH g AS (SELECT city, AVG(risk_score) AS average_risk FROM merchants
           WHERE city IS NOT NULL AND risk_score IS NOT NULL GROUP BY city),
b AS (SELECT * FROM g ORDER BY average_risk DESC NULLS LAST, city ASC NULLS FIRST LIMIT 1)
SELECT city, average_risk FROM b
UNION ALL SELECT '', 0.0 WHERE NOT EXISTS (SELECT 1 FROM b)
"""

RISKIEST_CITY_LOOSE_SQL = """
WITH g AS (SELECT city, AVG(risk_score) AS average_risk FROM merchants
           WHERE city IS NOT NULL OR risk_score IS NOT NULL GROUP BY city),
b AS (SELECT * FROM g ORDER BY average_risk DESC NULLS LAST, city ASC NULLS FIRST LIMIT 1)
SELECT city, average_risk FROM b
UNION ALL SELECT '', 0.0 WHERE NOT EXISTS (SELECT 1 FROM b)
"""

STRICT_EMAIL_SQL = f"""
WITH p AS ({TYPED_PROFILES_SQL}),
e AS (SELECT * REPLACE (trim(email, ' ') AS email) FROM p)
SELECT * FROM e WHERE email IS NOT NULL AND email <> '' AND regexp_matches(email, '(?s)^.+@.+\\..+$')
"""

REVIEW_QUEUE_SQL = f"""
SELECT * FROM ({TYPED_PROFILES_SQL})
WHERE risk_score BETWEEN 40 AND 80 AND kyc_status IN ('PENDING', 'REVIEW')
"""

CURRENT_PROFILES_SQL = f"""
SELECT * EXCLUDE (pos) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY merchant_id ORDER BY onboarding_date DESC NULLS LAST,
         risk_score DESC NULLS LAST, city ASC NULLS LAST, merchant_name ASC NULLS LAST,
         email ASC NULLS LAST, kyc_status ASC NULLS LAST) AS pos
  FROM ({TYPED_PROFILES_SQL})) WHERE pos = 1
"""
