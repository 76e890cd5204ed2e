"""The live readings API as a partitioned Spark data source.

One input partition per active region and page, so requests run in parallel
on the executors. Each row is one request: the region and page asked for, the
request time, and either the reply (status and body) or the error text. A
failed request never fails the read; the collector turns it into a reject.

Options:

* ``targets``: JSON list of ``{"sido_name", "rows_per_page", "max_pages"}``
  (see :func:`targets_option`);
* ``endpoint``: the readings URL; without one, every request reports the
  error ``no endpoint configured`` and nothing is sent;
* ``service_key``: the API key; ``timeout``: seconds per request (30).
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "airstrata_readings_api"
SCHEMA = (
    "sido_name string, page_no int, requested_at timestamp_ntz, "
    "http_status int, body string, error string"
)
DEFAULT_TIMEOUT = 30.0


class RequestPartition(InputPartition):
    def __init__(self, sido_name: str, page_no: int, rows_per_page: int):
        super().__init__((sido_name, page_no))
        self.sido_name = sido_name
        self.page_no = page_no
        self.rows_per_page = rows_per_page


def fetch(endpoint: str, params: dict, timeout: float) -> tuple[int | None, str | None, str | None]:
    """One GET: (status, body, error). Errors are returned, never raised."""
    url = endpoint + ("&" if "?" in endpoint else "?") + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body, f"HTTP {err.code}"
    except Exception as err:  # timeouts, refused connections, DNS failures
        return None, None, f"{type(err).__name__}: {err}"


class ReadingsApiReader(DataSourceReader):
    def __init__(self, options: dict, request=fetch):
        self.options = options
        self.request = request

    def partitions(self):
        targets = json.loads(self.options.get("targets", "[]"))
        parts = []
        for t in targets:
            for page in range(1, int(t.get("max_pages") or 1) + 1):
                parts.append(RequestPartition(t["sido_name"], page, int(t.get("rows_per_page") or 100)))
        return parts

    def read(self, partition: RequestPartition):
        endpoint = self.options.get("endpoint") or ""
        timeout = float(self.options.get("timeout") or DEFAULT_TIMEOUT)
        requested_at = dt.datetime.now().replace(microsecond=0)
        if not endpoint:
            yield (partition.sido_name, partition.page_no, requested_at, None, None,
                   "no endpoint configured")
            return
        # Query parameters of the public readings API.
        params = {
            "serviceKey": self.options.get("service_key", ""),
            "returnType": "json",
            "numOfRows": partition.rows_per_page,
            "pageNo": partition.page_no,
            "sidoName": partition.sido_name,
            "ver": "1.0",
        }
        status, body, error = self.request(endpoint, params, timeout)
        yield (partition.sido_name, partition.page_no, requested_at, status, body, error)


class ReadingsApiSource(DataSource):
    """``spark.read.format("airstrata_readings_api")``: one request per region and page."""

    request = staticmethod(fetch)

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ReadingsApiReader(self.options, self.request)


def targets_option(targets: DataFrame) -> str:
    """The active targets as the ``targets`` option (a small, bounded list of regions)."""
    rows = (
        targets.where(F.col("active"))
        .select("sido_name", "rows_per_page", "max_pages")
        .orderBy("sido_name")
        .collect()
    )
    return json.dumps([r.asDict() for r in rows], ensure_ascii=False)


def read_feed(spark, targets: DataFrame, endpoint: str = "", service_key: str = "",
              timeout: float = DEFAULT_TIMEOUT, request=fetch) -> DataFrame:
    """Request every active region's pages; one row per request.

    Rows get a ``fetch_id`` so they can go straight into the collector. ``request`` sends one
    request, as :func:`fetch` does; give another for an API behind a proxy or with its own login.
    """
    # Ship this module's code with the source, so executors need not install the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(type("Source", (ReadingsApiSource,), {"request": staticmethod(request)}))
    replies = (
        spark.read.format(SOURCE_NAME)
        .option("targets", targets_option(targets))
        .option("endpoint", endpoint)
        .option("service_key", service_key)
        .option("timeout", str(timeout))
        .load()
    )
    return replies.withColumn("fetch_id", F.monotonically_increasing_id())
