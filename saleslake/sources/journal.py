"""Write-ahead journal of marker files, used to recover incomplete steps after a restart."""

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from saleslake.sources.location import Location


def new_step_name() -> str:
    """Return a unique step name, prefixed with a timestamp so listings sort chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Journal:
    """Writes one JSON marker when a step begins and one when it ends. Assumes a single writer."""

    def __init__(self, root: Location) -> None:
        self._begun = root / "begun"
        self._finished = root / "finished"

    def begin(self, step: str, details: Mapping[str, object]) -> None:
        """Record the start of a step, with the details needed to recover it after a restart."""
        (self._begun / _step_to_file_name(step)).write_text(
            json.dumps(details, default=str)
        )

    def finish(self, step: str, outcome: Mapping[str, object] | None = None) -> None:
        """Record that the step is complete."""
        file = _step_to_file_name(step)
        (self._finished / file).write_text(json.dumps(outcome or {}, default=str))
        # Archive the begin marker so that scanning for unfinished steps never lists the history.
        (self._begun / file).rename(self._finished / f"_begun-{file}")

    def is_finished(self, step: str) -> bool:
        """Return whether the step has completed."""
        return (self._finished / _step_to_file_name(step)).exists()

    def unfinished(self) -> dict[str, dict]:
        """Return the details of each started but unfinished step, keyed by step name."""
        files = [
            file
            for file in self._begun.children()
            if not (self._finished / file).exists()
        ]
        return {
            _parse_step_name(file): json.loads((self._begun / file).read_text())
            for file in files
        }

    def outcomes(self, schema: str) -> DataFrame:
        """Return the recorded outcomes, one row per finished step."""
        spark = self._finished.spark
        paths = [self._finished.uri] if self._finished.exists() else []
        return spark.read.schema(schema).json(paths, mode="FAILFAST")


def _step_to_file_name(step: str) -> str:
    return f"step-{quote(step, safe='')}.json"


def _parse_step_name(file_name: str) -> str:
    return unquote(file_name.removeprefix("step-").removesuffix(".json"))
