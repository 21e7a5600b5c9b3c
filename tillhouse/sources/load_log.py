"""Track which landed batches of a dataset have been processed, and the result of each."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tillhouse.datasets import BIGINT, STRING, STRING_ARRAY, build_schema
from tillhouse.sources.files import Location

_LOAD_RESULT_SCHEMA = build_schema(
    file_name=STRING, batch_rows=BIGINT, reasons=STRING_ARRAY
)


@dataclass(frozen=True)
class LoadResult:
    """The outcome of one batch. ``reasons`` lists why it was rejected and is empty if it loaded."""

    file_name: str
    batch_rows: int = 0
    reasons: tuple[str, ...] = ()


class LoadLog:
    """Stores one small JSON file per batch, so finding pending ones takes two folder listings."""

    def __init__(self, home: Location):
        self.home = home

    def handled(self) -> set[str]:
        return {name.removesuffix(".json") for name in self.home.names()}

    def record(
        self, results: Iterable[LoadResult], batch_names: Iterable[str] = ()
    ) -> None:
        """Record ``results``, plus a zero-row result for every other batch in ``batch_names``.

        Results are written oldest first, so an interruption only replays the newest batches.
        """
        by_name = {
            result.file_name: result
            for result in [*map(LoadResult, batch_names), *results]
        }
        for name in sorted(by_name.keys() - self.handled()):
            self.home.publish_text(f"{name}.json", json.dumps(asdict(by_name[name])))

    def read(self) -> DataFrame:
        paths = [self.home.path] if self.home.exists() else []
        return self.home.spark.read.schema(_LOAD_RESULT_SCHEMA).json(paths)
