"""Reference implementation that applies a change feed sequentially."""

from tests.builders import record

_PAYLOAD_COLUMNS = ("municipio", "detected_at", "frp", "remark")


def replay_changes(records: list[dict], changes: list[dict]) -> list[dict]:
    """Deduplicate changes and apply them in ``(changed_at, change_id)`` order."""
    state = {row["id"]: row for row in records}
    distinct_changes = {
        (change["changed_at"], change["change_id"]): change for change in changes
    }
    for (changed_at, _), change in sorted(distinct_changes.items()):
        record_id = change["record_id"]
        kind = change["change_kind"]
        actor = change["actor"]
        payload = {column: change[column] for column in _PAYLOAD_COLUMNS}
        if record_id in state:
            updates_by_kind = {
                "update": payload,
                "delete": {
                    "is_deleted": True,
                    "deleted_at": changed_at,
                    "deleted_by": actor,
                },
                "restore": {
                    "is_deleted": False,
                    "deleted_at": None,
                    "deleted_by": None,
                },
            }
            updated = state[record_id] | updates_by_kind.get(kind, {})
            # Compare reprs so that NaN equals NaN.
            if repr(updated) != repr(state[record_id]):
                state[record_id] = updated | {"updated_at": changed_at}
        elif kind == "insert":
            state[record_id] = record(
                record_id,
                created_at=changed_at,
                created_by=actor,
                updated_at=changed_at,
                updated_by=None,
                **payload,
            )
    return list(state.values())
