"""Raw extracts load with exact values; rows that do not fit are quarantined."""

import pytest

from review_mart.sources.ingest import ingest_table


def write_text(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_keeps_values_and_quarantines(spark, tmp_path):
    # Made-up review rows; one has a quoted comma and a line break, one a bad
    # score, one no review id.
    extract = tmp_path / "stg_reviews.csv"
    write_text(
        extract,
        "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,,"  ótimo, chegou\r\nrápido ",2018-01-16 00:00:00,2018-01-17 10:00:00\n'
        "r2,o2,cinco,,bom,2018-01-16 00:00:00,\n"
        ",o3,4,,ok,2018-01-16 00:00:00,\n"
        "r1,o1,5,,x,2018-01-16 00:00:00,\n",
    )
    out = str(tmp_path / "out")
    counts = ingest_table(spark, str(extract), "stg_reviews", out, "csv").first()
    assert (counts["rows_read"], counts["rows_loaded"], counts["rows_quarantined"]) == (4, 2, 2)
    loaded = spark.read.parquet(f"{out}/stg_reviews").orderBy("review_comment_message").collect()
    assert loaded[0]["review_comment_message"] == "  ótimo, chegou\r\nrápido "
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/_quarantine/stg_reviews").collect())
    assert reasons == ["NULL review_id", "unreadable review_score"]


def test_missing_column_fails(spark, tmp_path):
    extract = tmp_path / "stg_sellers.csv"
    write_text(extract, "seller_id,seller_city\ns1,Curitiba\n")
    with pytest.raises(ValueError, match="seller_state"):
        ingest_table(spark, str(extract), "stg_sellers", str(tmp_path / "out"), "csv")


def test_parquet_round_trip(spark, data_dir, tmp_path):
    src = str(data_dir / "odd" / "stg_products.parquet")
    out = str(tmp_path / "out")
    counts = ingest_table(spark, src, "stg_products", out, "parquet").first()
    original = spark.read.parquet(src)
    assert counts["rows_read"] == original.count() == counts["rows_loaded"] + counts["rows_quarantined"]
    loaded = spark.read.parquet(f"{out}/stg_products")
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(
        map(tuple, original.where("product_id is not null").collect()), key=repr
    )


def test_csv_extracts_round_trip_every_table(spark, data_dir, tmp_path):
    """Every staging table written as quoted CSV reads back to the same typed rows.

    Empty strings are written quoted and read back as empty strings; NULLs are
    written as unquoted empty fields.
    """
    from review_mart.schemas import STAGING_SCHEMAS
    from review_mart.sources.ingest import ingest_folder
    from review_mart.sources.staging import read_table

    src = str(data_dir / "sf0.001")
    extracts = tmp_path / "csv"
    for table in STAGING_SCHEMAS:
        original = read_table(spark, src, table)
        (
            original.coalesce(2)
            .write.option("header", True)
            .option("quoteAll", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(str(extracts / f"{table}.csv"))
        )
    out = str(tmp_path / "out")
    counts = {r["table_name"]: r for r in ingest_folder(spark, str(extracts), out, fmt="csv").collect()}
    for table in STAGING_SCHEMAS:
        original = read_table(spark, src, table)
        loaded = spark.read.schema(STAGING_SCHEMAS[table]).parquet(f"{out}/{table}")
        assert counts[table]["rows_quarantined"] == 0, table
        assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr), table
