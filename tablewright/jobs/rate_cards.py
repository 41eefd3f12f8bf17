"""Rate-card seeds: CSV files loaded into the typed table ``rate_cards``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.common import rate_card_files, shipments
from tablewright.operators.quality import data_test_generic
from tablewright.plans.warehouse import Warehouse
from tablewright.sources.seeds import load_seed, parse_csv_files, parse_csv_inferred

RATE_CARDS = "rate_cards"
# Declared column types of a rate card, in header order.
RATE_CARD_COLUMNS = [
    ("rate_id", "bigint"), ("depot_code", "string"), ("carrier", "string"), ("service_level", "string"),
    ("weight_from_kg", "double"), ("weight_to_kg", "double"), ("price", "decimal(12,2)"),
    ("currency", "string"), ("valid_from", "date"), ("comment", "string"),
]


def rate_cards(files: DataFrame) -> DataFrame:
    """Typed rate-card records of every file, with ``source_file`` and ``record_no``."""
    return parse_csv_files(files, RATE_CARD_COLUMNS)


def load_rate_cards(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Replace ``rate_cards`` with the records of ``files``.

    Parsing happens while the new version is written, so a value that does not
    parse fails the write and the previous table stays.
    """
    wh.replace(RATE_CARDS, rate_cards(files))
    return wh.read(RATE_CARDS)


def seed_load_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rate_cards(Warehouse.for_run(spark, "seeds"), rate_card_files(spark, data_dir))


def seed_load_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate cards with column types guessed from the values."""
    wh = Warehouse.for_run(spark, "seeds_inferred")
    wh.replace(RATE_CARDS, parse_csv_inferred(rate_card_files(spark, data_dir)))
    return wh.read(RATE_CARDS)


def seed_load_partial_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate cards whose ids stay text and whose prices are exact; all other types follow the values."""
    return load_seed(Warehouse.for_run(spark, "seeds_partial"), RATE_CARDS, rate_card_files(spark, data_dir),
                     [("rate_id", "string"), ("price", "decimal(12,2)")])


def test_depots_in_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment depot must appear in the loaded rate cards."""
    cards = rate_cards(rate_card_files(spark, data_dir))
    return data_test_generic(shipments(spark, data_dir), "relationships", "depot_code",
                             parent=cards, parent_column="depot_code")
