"""Jobs checked by an exact round trip rather than by SQL."""

from pyspark.sql import functions as F

from cardflow.operators.transactions import decode_messages, distinct_messages, transactions
from cardflow.plans import messages as message_jobs
from cardflow.plans.batch_views import read_view_store, refresh_view
from cardflow.plans.tables import archive_lines, messages
from cardflow.schemas import TRANSACTION_FIELDS
from frames import multiset, spark_rows


def test_published_messages_decode_to_their_source(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    published = message_jobs.transaction_publish(spark, tables)
    assert published.columns == ["topic", "value"]
    assert published.where(F.col("topic") != "card-auth-mirror").count() == 0
    back = decode_messages(published)
    assert back.where(~F.col("decodable")).count() == 0
    source = transactions(distinct_messages(messages(spark, tables)))
    assert multiset(spark_rows(back.select(*TRANSACTION_FIELDS)), TRANSACTION_FIELDS) == multiset(
        spark_rows(source.select(*TRANSACTION_FIELDS)), TRANSACTION_FIELDS
    )


def test_batch_view_rerun_rewrites_only_its_own_snapshot(spark, data_dir, scratch):
    lines = archive_lines(spark, f"{data_dir}/sf0.001")
    store = f"{scratch}/store"
    first = refresh_view(spark, lines.where(F.col("file_path") < "card-auth/26-03-15"), f"{scratch}/w1", store, "2026-03-15 06:00:00")
    second = refresh_view(spark, lines, f"{scratch}/w2", store, "2026-03-29 06:00:00")
    cols = ["dimension", "dim_value", "hour", "total_count", "total_sum", "run_id"]
    before = multiset(spark_rows(read_view_store(spark, store)), cols)
    refresh_view(spark, lines, f"{scratch}/w3", store, "2026-03-29 06:00:00")
    assert multiset(spark_rows(read_view_store(spark, store)), cols) == before
    runs = {r.run_id for r in read_view_store(spark, store).select("run_id").distinct().collect()}
    assert runs == {first, second}
