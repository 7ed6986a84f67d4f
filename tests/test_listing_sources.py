from decimal import Decimal

from domusight.sources.listings import range_options


def test_relations_are_read_in_ranges():
    assert range_options("ad_id", Decimal(3), Decimal(900), 8) == {
        "partitionColumn": "ad_id", "lowerBound": "3", "upperBound": "900", "numPartitions": "8"}
    assert range_options("ad_id", 0, 0, 8)["upperBound"] == "0"
    assert range_options("ad_id", None, None, 8) == {}
