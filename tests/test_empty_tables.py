from concurrent.futures import ThreadPoolExecutor

from paged_events import schemas
from paged_events.queries import catalog
from tests.helpers import write_table


def test_all_queries_succeed_with_no_rows_on_empty_tables(spark, tmp_path):
    for table in vars(schemas).values():
        if isinstance(table, schemas.Table):
            write_table(tmp_path, table, [])

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda query=query: query(spark.newSession(), str(tmp_path)).collect()
            )
            for name, query in catalog().items()
        }
    assert {
        name: error_or_rows
        for name, future in futures.items()
        if (error_or_rows := future.exception() or future.result())
    } == {}
