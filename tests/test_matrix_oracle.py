from agrocube.plans import matrix as M

from .oracle import check


def test_matrix_matches_sql(spark, sf001):
    check(M.agro_climate_matrix_job(spark, sf001), M.AGRO_CLIMATE_MATRIX_SQL, sf001)


def test_same_month_matches_sql(spark, sf001):
    check(M.agro_climate_matrix_same_month_job(spark, sf001), M.AGRO_CLIMATE_MATRIX_SAME_MONTH_SQL, sf001)


def test_collisions_match_sql(spark, sf001):
    check(M.matrix_key_collisions_job(spark, sf001), M.MATRIX_KEY_COLLISIONS_SQL, sf001)


def test_null_audit_matches_sql(spark, sf001):
    check(M.matrix_null_audit_job(spark, sf001), M.MATRIX_NULL_AUDIT_SQL, sf001)


def test_matrix_on_odd_rows(spark, odd):
    check(M.agro_climate_matrix_job(spark, odd), M.AGRO_CLIMATE_MATRIX_SQL, odd)


def test_index_snap_has_unique_keys(spark, sf001):
    m = M.agro_climate_matrix_index_snap_job(spark, sf001)
    assert m.columns == M.MATRIX_COLUMNS
    assert m.count() > 0
    assert M.key_collisions(m).count() == 0


def test_matrix_job_stores_audit_with_total(spark, sf0001):
    import glob
    import os
    m = M.agro_climate_matrix_job(spark, sf0001)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    totals = glob.glob(f"{root.replace('file:', '')}/agrocube/agro_climate_matrix/*/null_total")
    newest = max(totals, key=os.path.getmtime)
    total = spark.read.parquet(newest).first()
    assert total["row_count"] == m.count()
    assert total["null_count"] == M.null_audit(m).agg({"null_count": "sum"}).first()[0]
