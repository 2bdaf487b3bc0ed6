"""A workspace's commit log: one small JSON file per completed step. A table is visible once a record references it."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from tillcraft.sources.files import FileSystemClient
from tillcraft.sources.parts import Part

# Read in parallel: a stream writes one record per micro-batch, and each object store read takes tens of milliseconds.
LOG_READER_THREADS = 16


@dataclass
class StepRecord:
    """A log record of a step's parameters and outputs.

    ``marks`` holds persistent metadata about the world, such as the applied exchange rate, which derived worlds
    inherit. ``report`` holds the step's own metrics. A record with ``resets`` set invalidates all earlier records.
    ``inherited`` maps the names of steps whose results were carried over from another target to their parameters.
    """

    name: str
    source: str | None
    parameters: dict[str, Any] = field(default_factory=dict)
    replaced: dict[str, list[Part]] = field(default_factory=dict)
    appended: dict[str, list[Part]] = field(default_factory=dict)
    exported: dict[str, Part] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    report: dict[str, Any] = field(default_factory=dict)
    resets: bool = False
    finished_at: str | None = None
    inherited: dict[str, dict[str, Any]] = field(default_factory=dict)

    def stands_for(self) -> dict[str, "StepRecord"]:
        """Return the steps this record marks as completed, by name: this step and any inherited ones."""
        inherited_records = {
            name: StepRecord(name, self.source, parameters)
            for name, parameters in self.inherited.items()
        }
        return inherited_records | {self.name: self}

    def rows(self, table: str) -> int:
        """Return the number of rows the step wrote to a table."""
        return sum(
            part.rows or 0
            for part in self.replaced.get(table, []) + self.appended.get(table, [])
        )


def to_logged_value(value: Any) -> Any:
    """Round-trip a value through JSON as the log does: dates and decimals become strings, and tuples become lists."""
    return json.loads(json.dumps(value, default=str))


def read_log(fs: FileSystemClient, root: str) -> list[StepRecord]:
    """Read all records under ``root``, oldest first. Return an empty list if the folder is not a workspace."""
    paths = [
        f"{root}/_steps/{name}"
        for name in fs.names(f"{root}/_steps")
        if name.endswith(".json")
    ]
    with ThreadPoolExecutor(LOG_READER_THREADS) as pool:
        return [_decode_record(text) for text in pool.map(fs.read_text, paths)]


def write_record(
    fs: FileSystemClient, root: str, sequence_number: int, record: StepRecord
) -> StepRecord:
    """Write a record at ``sequence_number``. Fails if a concurrent writer has already used that number."""
    fields = {**asdict(record), "finished_at": datetime.now(UTC).isoformat()}
    text = json.dumps(fields, default=str, indent=1)
    fs.create_text(f"{root}/_steps/{sequence_number:09d}.json", text)
    return _decode_record(text)


def get_records_since_reset(records: list[StepRecord]) -> list[StepRecord]:
    """Return the records after the latest reset, or all records if there was no reset."""
    last_reset_index = max(
        (index for index, record in enumerate(records) if record.resets), default=-1
    )
    return records[last_reset_index + 1 :]


def _decode_record(text: str) -> StepRecord:
    fields = json.loads(text)
    for change_type in ("replaced", "appended"):
        fields[change_type] = {
            table: [Part(**part) for part in parts]
            for table, parts in fields[change_type].items()
        }
    fields["exported"] = {
        name: Part(**part) for name, part in fields["exported"].items()
    }
    return StepRecord(**fields)
