from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stayline.modeling import uplift
from stayline.plans.inputs import read_next_extract
from stayline.session import session_settings
from stayline.sources.tables import read_table


def test_uplift_limits_customers_per_partition(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(uplift, "CUSTOMERS_PER_TASK", 400, raising=False)
    tables = (
        read_table(spark, medium_dir, name)
        for name in ("subscribers", "retention_contacts")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result_df = uplift.estimate_offer_uplift(
                *tables, read_next_extract(spark, medium_dir)
            )
    partition_sizes_df = result_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 400
