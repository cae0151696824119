"""Library circulation: typed loans, loan length, valid loans per category, the most
borrowed category, member activity, category reach and top books per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import parse_date
from fieldbook.operators import best_row, top_n_per_group
from fieldbook.session import cut_lineage, use_utc
from fieldbook.sources import RawTables, read_raw, write_table

CIRCULATION_COLUMNS = ["book_id", "member_id", "borrow_date", "return_date", "category"]


def load_loans(spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """The five circulation columns, both dates parsed from yyyy-MM-dd (other text NULL)."""
    use_utc(spark)
    raw = read_raw(spark, tables, "loans", fmt, strict)
    return raw.select(
        "book_id", "member_id",
        parse_date("borrow_date", strict=strict).alias("borrow_date"),
        parse_date("return_date", strict=strict).alias("return_date"),
        "category",
    )


def with_days(loans: DataFrame) -> DataFrame:
    """Add int ``days`` = return - borrow in whole days (NULL if either is NULL)."""
    return loans.withColumn("days", F.datediff("return_date", "borrow_date"))


def valid_loans(loans: DataFrame) -> DataFrame:
    """Returned loans of non-negative length; drops unreturned, lost and back-dated loans."""
    return with_days(loans).filter(F.col("days") >= 0)


def category_borrows(valid: DataFrame) -> DataFrame:
    return valid.groupBy("category").agg(F.count(F.lit(1)).alias("borrows"))


def top_category(borrows: DataFrame) -> DataFrame:
    return best_row(borrows, [F.col("borrows").desc(), F.col("category").asc_nulls_first()])


def member_activity(valid: DataFrame) -> DataFrame:
    """Per member: valid loans, distinct books and mean loan length.

    Spark computes the distinct count by first grouping on (member, book), which spreads
    a very active member over many tasks before the per-member step.
    """
    return valid.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_distinct("book_id").alias("distinct_books"),
        F.avg("days").alias("avg_days"),
    )


def category_reach(valid: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Valid loans and an estimate of distinct members per category (HyperLogLog++)."""
    return valid.groupBy("category").agg(
        F.count(F.lit(1)).alias("borrows"),
        F.approx_count_distinct("member_id", relative_sd).alias("approx_members"),
    )


def top_books_per_category(valid: DataFrame, n: int = 3) -> DataFrame:
    """The n most borrowed books per category (ties by smallest book id)."""
    per_book = valid.groupBy("category", "book_id").agg(F.count(F.lit(1)).alias("loans"))
    ranked = top_n_per_group(
        per_book, ["category"], [F.col("loans").desc(), F.col("book_id").asc()], n, "book_rank"
    )
    return ranked.select("category", "book_rank", "book_id", "loans")


def also_borrowed(valid: DataFrame, n: int = 5, min_shared: int = 2, part_books: int = 500) -> DataFrame:
    """The ``n`` books whose borrowers overlap most with each book's own (shared borrowers as a
    share of all borrowers of the two), among those with at least ``min_shared`` in common.

    Books are paired through the members who borrowed both. A member's books are dealt into parts
    of about ``part_books``, and two parts at a time meet under a key of their own, so the pairs
    of a member with very many books are formed by many tasks.
    """
    borrowers = cut_lineage(valid.select("book_id", "member_id").dropna().distinct())
    readers = borrowers.groupBy("book_id").agg(F.count(F.lit(1)).alias("readers"))
    parts = borrowers.groupBy("member_id").agg(F.ceil(F.count(F.lit(1)) / part_books).alias("parts")).filter("parts > 0")
    own = F.pmod(F.hash("book_id"), F.col("parts"))
    dealt = borrowers.join(cut_lineage(parts), "member_id").select(
        "member_id", "book_id", own.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    ).select("member_id", "book_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    second = dealt.select("member_id", "low", "high", F.col("book_id").alias("other_book_id"), F.col("part").alias("other_part"))
    # within a part's own key all of its pairs count, elsewhere only those of different parts
    pairs = dealt.join(second, ["member_id", "low", "high"]).filter(
        (F.col("book_id") < F.col("other_book_id")) & ((F.col("low") == F.col("high")) | (F.col("part") != F.col("other_part")))
    ).groupBy("book_id", "other_book_id").agg(F.count(F.lit(1)).alias("shared_members")).filter(F.col("shared_members") >= min_shared)
    either = F.col("readers") + F.col("other_readers") - F.col("shared_members")
    compared = (
        pairs.join(readers, "book_id")
        .join(readers.select(F.col("book_id").alias("other_book_id"), F.col("readers").alias("other_readers")), "other_book_id")
        .withColumn("similarity", F.col("shared_members") / either)
    )
    both_ways = compared.select(
        F.inline(F.array(
            F.struct(F.col("book_id"), F.col("other_book_id")),
            F.struct(F.col("other_book_id").alias("book_id"), F.col("book_id").alias("other_book_id")),
        )), "shared_members", "similarity",
    )
    order = [F.desc("similarity"), F.desc("shared_members"), F.asc("other_book_id")]
    ranked = top_n_per_group(both_ways, ["book_id"], order, n, "book_rank")
    return ranked.select("book_id", "book_rank", "other_book_id", "shared_members", "similarity")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_loans(load_loans(spark, base_dir))


# ---------------------------------------------------------------- jobs


def loan_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_loans(spark, base_dir)


def loans_with_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_days(load_loans(spark, base_dir))


def valid_returned_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return _valid(spark, base_dir)


def category_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid loans per category, not published."""
    return category_borrows(_valid(spark, base_dir))


def publish_circulation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish valid loans per category as ``loan_category_borrows``."""
    return write_table(category_borrows(_valid(spark, base_dir)), "loan_category_borrows")


def most_borrowed_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_category(category_borrows(_valid(spark, base_dir)))


def member_loan_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_activity(_valid(spark, base_dir))


def category_member_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_reach(_valid(spark, base_dir))


def category_top_books(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_books_per_category(_valid(spark, base_dir))


def publish_also_borrowed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the recommendations of every book as ``loan_also_borrowed``."""
    return write_table(also_borrowed(_valid(spark, base_dir)), "loan_also_borrowed")


# ---------------------------------------------------------------- reference SQL

TYPED_LOANS_SQL = """
SELECT book_id, member_id,
       CAST(try_strptime(borrow_date, '%Y-%m-%d') AS DATE) AS borrow_date,
       CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) AS return_date,
       category
FROM loans
"""

VALID_LOANS_SQL = f"""
SELECT *, CAST(date_diff('day', borrow_date, return_date) AS INT) AS days
FROM ({TYPED_LOANS_SQL}) WHERE date_diff('day', borrow_date, return_date) >= 0
"""

CATEGORY_BORROWS_SQL = f"SELECT category, COUNT(*) AS borrows FROM ({VALID_LOANS_SQL}) GROUP BY 1"

TOP_CATEGORY_SQL = f"""
SELECT * FROM ({CATEGORY_BORROWS_SQL}) ORDER BY borrows DESC, category ASC NULLS FIRST LIMIT 1
"""

MEMBER_ACTIVITY_SQL = f"""
SELECT member_id, COUNT(*) AS loan_count, COUNT(DISTINCT book_id) AS distinct_books,
       AVG(days) AS avg_days
FROM ({VALID_LOANS_SQL}) GROUP BY 1
"""

TOP_BOOKS_SQL = f"""
WITH b AS (SELECT category, book_id, COUNT(*) AS loans FROM ({VALID_LOANS_SQL}) GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY loans DESC, book_id ASC)
                     AS INT) AS book_rank FROM b)
SELECT category, book_rank, book_id, loans FROM r WHERE book_rank <= 3
"""

LOAN_DAYS_SQL = f"""
SELECT *, CAST(date_diff('day', borrow_date, return_date) AS INT) AS days FROM ({TYPED_LOANS_SQL})
"""

ALSO_BORROWED_SQL = f"""
WITH b AS (SELECT DISTINCT book_id, member_id FROM ({VALID_LOANS_SQL})),
n AS (SELECT book_id, count(*) AS readers FROM b GROUP BY 1),
p AS (SELECT x.book_id, y.book_id AS other_book_id, count(*) AS shared_members
      FROM b x JOIN b y ON x.member_id = y.member_id AND x.book_id <> y.book_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.*, shared_members / (n.readers + o.readers - shared_members) AS similarity
      FROM p JOIN n ON n.book_id = p.book_id JOIN n o ON o.book_id = p.other_book_id)
SELECT book_id, CAST(row_number() OVER w AS INT) AS book_rank, other_book_id, shared_members, similarity
FROM s WINDOW w AS (PARTITION BY book_id ORDER BY similarity DESC, shared_members DESC, other_book_id)
QUALIFY book_rank <= 5
"""
