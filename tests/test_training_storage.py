import pytest
from pyspark.sql.functions import count, count_distinct
from stayline.operators.oversampling import MinorityClass, generate_smote_samples
from tests.support import physical_plan


@pytest.fixture
def examples(spark):
    return spark.range(300).selectExpr(
        "id", "int(id < 90) label", "array(id % 200, sin(id)) point"
    )


def test_smote_truncates_neighbor_search_lineage(examples):
    synthetic_df = generate_smote_samples(MinorityClass.of(examples), 5, 42)
    assert "MapInArrow" not in physical_plan(synthetic_df)
    assert synthetic_df.agg(count("point"), count_distinct("base_id")).first() == (
        120,
        90,
    )
