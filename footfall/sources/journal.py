"""A write-ahead journal that applies each table change atomically and exactly once.

A change first writes its data files to a hidden staging directory next to the table, then writes a
commit record. Until that record exists the table is untouched; afterwards the change can always be
rolled forward from the staged files. Moving the record to the table's ``_applied`` directory marks
the change as applied.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from urllib.parse import quote

from footfall.storage import Storage

# The overwrite scope of a change.
NOTHING = "nothing"
PARTITIONS = "partitions"
TABLE = "table"


@dataclass(frozen=True)
class Change:
    """A named write to ``partitions``, with ``replaces`` as its overwrite scope."""

    name: str
    partitions: list[str]
    replaces: str


class Journal:
    """Tracks the pending and applied changes of the table at ``table_path``."""

    def __init__(self, storage: Storage, table_path: str):
        self._storage = storage
        self._applied = f"{table_path}/_applied"
        # Stage files next to the table so they survive an overwrite of the table directory.
        parent, _, table_name = storage.qualified(table_path).rpartition("/")
        self.pending_rows = f"{parent}/_{table_name}.pending"
        self._note = f"{self.pending_rows}/_change.json"
        self._cleared = f"{self.pending_rows}/_cleared"

    def pending(self) -> Change | None:
        """Return the change that is committed but not yet fully applied, if any."""
        return self._read(self._note)

    def applied(self, name: str) -> Change | None:
        """Return the named change if it was applied. Replacing the table resets this history."""
        return self._read(self._record_of(name))

    def begin(self, change: Change) -> None:
        """Write the commit record for a change that is fully staged in ``pending_rows``."""
        self._storage.write_text(self._note, json.dumps(asdict(change)))

    def is_cleared(self) -> bool:
        """Return whether the rows replaced by the pending change have been deleted."""
        return self._storage.exists(self._cleared)

    def mark_cleared(self) -> None:
        """Record that the replaced rows are deleted, so any files later found there are new."""
        self._storage.write_text(self._cleared, "")

    def end(self, change: Change) -> None:
        """Mark the pending change as fully applied."""
        self._storage.make_folder(self._applied)
        self._storage.move(self._note, self._record_of(change.name))

    def _record_of(self, name: str) -> str:
        return f"{self._applied}/{quote(name, safe='')}.json"

    def _read(self, path: str) -> Change | None:
        if not self._storage.exists(path):
            return None
        return Change(**json.loads(self._storage.read_text(path)))
