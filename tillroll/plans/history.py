"""The product catalog through time: every version of every product, as catalog files came in."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.catalog_lines import parse_product_lines
from tillroll.operators.history import add_version, begin_history, rows_on
from tillroll.plans.loads import LOAD_PRODUCTS_CSV_SQL
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import PRODUCT_FILE_LINES, products, read_table
from tillroll.sources.versions import VersionedTable
from tillroll.workspace import run_folder

#: Day from which the incoming product file holds, unless the caller names files and days.
INCOMING_FROM = dt.date(2017, 7, 1)


class CatalogHistory:
    """A stored history of the product catalog that grows by one file at a time.

    Each file writes the whole history, which is as large as the catalog and its
    changes. A file that was loaded before for the same day changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.table = VersionedTable(spark, self.path)

    def begin(self, catalog: DataFrame) -> None:
        """Stores the catalog before any file, unless a history is there already."""
        if not self.table.steps():
            self.table.store(begin_history(catalog), "")

    def read(self) -> DataFrame:
        """Every product version with its validity period."""
        return self.table.read()

    def catalog_on(self, day: dt.date) -> DataFrame:
        """The product catalog of one day, in the columns of the product table."""
        return rows_on(self.read(), day)

    def load(self, lines: DataFrame, day: dt.date) -> None:
        """Adds a catalog file (line_no, line) that holds from the day on; invalid lines go to quarantine.

        Files must come in the order of their days, since a period can't begin before the one it follows.
        """
        content = lines.agg(F.count("*"), F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))).first()
        label = " ".join(map(str, (day, *content)))
        loaded = [step["label"] for step in self.table.steps()]
        if label in loaded:
            return
        latest = max(loaded).split(" ")[0]
        if day.isoformat() < latest:
            raise ValueError(f"a file for {day} can't follow one for {latest}")
        valid, invalid = parse_product_lines(lines)
        write_parquet(invalid, f"{self.path}/quarantine/{len(loaded)}-{uuid.uuid4().hex[:12]}")
        self.table.store(add_version(self.read(), valid, "product_id", day), label)


def catalog_history(
    spark: SparkSession,
    base_dir: str,
    files: Sequence[tuple[DataFrame, dt.date]] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Every version of the product catalog with the period in which it held.

    files are catalog files (line_no, line) with the day each takes effect; by default
    the incoming product file. output keeps the history for later files. See CatalogHistory.
    """
    history = CatalogHistory(spark, output or run_folder(spark, "catalog_history"))
    history.begin(products(spark, base_dir))
    for lines, day in files or [(read_table(spark, base_dir, PRODUCT_FILE_LINES), INCOMING_FROM)]:
        history.load(lines, day)
    return history.read()


CATALOG_HISTORY_SQL = f"""
WITH valid AS ({LOAD_PRODUCTS_CSV_SQL}),
newest AS (SELECT * EXCLUDE (line_no) FROM valid QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1),
changed AS (
    SELECT * FROM newest n WHERE (SELECT count(*) FROM products p WHERE p.product_id = n.product_id) <> 1
        OR NOT EXISTS (FROM products p WHERE p.product_id = n.product_id AND p.product_name = n.product_name
            AND p.product_category IS NOT DISTINCT FROM n.product_category AND p.price IS NOT DISTINCT FROM n.price))
SELECT *, CAST(NULL AS DATE) AS valid_from,
    CASE WHEN product_id IN (SELECT product_id FROM changed) THEN DATE '{INCOMING_FROM}' END AS valid_to FROM products
UNION ALL
SELECT *, DATE '{INCOMING_FROM}', NULL FROM changed"""
