"""HTTP JSON source: fetch many request URLs in parallel on the executors.

Each task fetches its share of the URL table with a small thread pool (network waits,
not CPU) and returns one row per URL: the fetch time, HTTP status, body text and any
error. A failed URL becomes a row with ``error`` set; ``strict`` mode fails the job
instead. Fetching is a side effect, so callers write the result once (``fetch_to``)
rather than recomputing it; a retried task may fetch its URLs again (at least once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FETCHED = ("fetched_at timestamp", "status_code int", "body string", "error string")
DEFAULT_TIMEOUT_S = 10
THREADS_PER_TASK = 16


def fetch_payloads(requests: DataFrame, timeout: float = DEFAULT_TIMEOUT_S, strict: bool = False,
                   tasks: int | None = None, threads: int = THREADS_PER_TASK) -> DataFrame:
    """Request the ``url`` of every row of ``requests`` and add the answer to the row's columns.

    Rows with the same URL are requested separately; one without a URL has failed. The
    per-partition function is self-contained, so executors need nothing of this package installed.
    """
    names = [*requests.columns, *(c.split()[0] for c in FETCHED)]

    def fetch_batches(batches):
        import datetime as dt
        import urllib.error
        import urllib.request
        from concurrent.futures import ThreadPoolExecutor

        import pyarrow as pa

        def fetch_one(url):
            if url is None:
                return None, None, None, "no URL"
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    body = resp.read().decode("utf-8")
                    status = getattr(resp, "status", None) or 200
                return dt.datetime.now(dt.timezone.utc), int(status), body, None
            except urllib.error.HTTPError as err:
                text = err.read().decode("utf-8", "replace") if err.fp else None
                return dt.datetime.now(dt.timezone.utc), int(err.code), text, f"HTTPError: {err.code}"
            except Exception as err:
                return None, None, None, f"{type(err).__name__}: {err}"

        kinds = (pa.timestamp("us", "UTC"), pa.int32(), pa.string(), pa.string())
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                urls = batch.column("url").to_pylist()
                got = list(pool.map(fetch_one, urls))
                if strict:
                    for url, (*_, error) in zip(urls, got):
                        if error:
                            raise RuntimeError(f"fetch failed for {url}: {error}")
                added = [pa.array([row[k] for row in got], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields), *FETCHED])
    return (requests.repartition(tasks) if tasks else requests).mapInArrow(fetch_batches, schema)


def fetch_to(requests: DataFrame, path: str, **kw) -> DataFrame:
    """Fetch once, write the results to ``path`` and return them read back."""
    fetch_payloads(requests, **kw).write.mode("overwrite").parquet(path)
    return requests.sparkSession.read.parquet(path)
