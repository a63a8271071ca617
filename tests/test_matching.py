"""Records that share a key are linked. The keys are made up."""

from strata.plans.matching import shared_key_edges


def test_only_shared_keys_give_edges_and_one_per_record(spark):
    keys = spark.createDataFrame(
        [("0a", "n:x"), ("0b", "n:x"), ("ff", "n:x"), ("0b", "e:y"), ("0c", "p:z")], "record_id string, k string"
    )
    found = sorted((r["src"].hex(), r["dst"].hex()) for r in shared_key_edges(keys).collect())
    assert found == [("0b", "0a"), ("ff", "0a")]
