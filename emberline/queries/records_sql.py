"""DuckDB SQL for the audited record queries."""

ACTIVE_RECORDS = """
SELECT id, municipio, detected_at, frp, remark, created_at, updated_at
FROM fire_records WHERE NOT is_deleted"""


def _join_change_request_sql(
    change_kind: str, sort_order: str, change_condition: str
) -> str:
    return f"""
FROM fire_records r LEFT JOIN (
    SELECT * FROM record_changes WHERE change_kind = '{change_kind}'
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY changed_at {sort_order}, change_id {sort_order}) = 1) c
  ON r.id = c.record_id AND ({change_condition})"""


_PAYLOAD_DIFFERS = """(r.municipio, r.detected_at, r.frp, r.remark)
    IS DISTINCT FROM (c.municipio, c.detected_at, c.frp, c.remark)"""

UPDATED_RECORDS = f"""
SELECT r.* REPLACE (
    if(change_id IS NULL, r.municipio, c.municipio) AS municipio,
    if(change_id IS NULL, r.detected_at, c.detected_at) AS detected_at,
    if(change_id IS NULL, r.frp, c.frp) AS frp,
    if(change_id IS NULL, r.remark, c.remark) AS remark,
    coalesce(changed_at, updated_at) AS updated_at)
{_join_change_request_sql("update", "DESC", _PAYLOAD_DIFFERS)}"""

_DELETION_DIFFERS = """(is_deleted, deleted_at, deleted_by)
    IS DISTINCT FROM (true, changed_at, actor)"""

_HAS_DELETION_MARKERS = "is_deleted OR deleted_at IS NOT NULL OR deleted_by IS NOT NULL"

SOFT_DELETED_RECORDS = f"""
SELECT r.* REPLACE (
    is_deleted OR change_id IS NOT NULL AS is_deleted,
    coalesce(changed_at, deleted_at) AS deleted_at,
    if(change_id IS NULL, deleted_by, actor) AS deleted_by,
    coalesce(changed_at, updated_at) AS updated_at)
{_join_change_request_sql("delete", "DESC", _DELETION_DIFFERS)}"""

RESTORED_RECORDS = f"""
SELECT r.* REPLACE (
    is_deleted AND change_id IS NULL AS is_deleted,
    if(change_id IS NULL, deleted_at, NULL) AS deleted_at,
    if(change_id IS NULL, deleted_by, NULL) AS deleted_by,
    coalesce(changed_at, updated_at) AS updated_at)
{_join_change_request_sql("restore", "ASC", _HAS_DELETION_MARKERS)}"""

# Computes each record's state after every change request and compares it with the previous state.
REPLAYED_RECORDS = """
WITH requests AS (
    SELECT *, record_id AS id,
           row_number() OVER (PARTITION BY record_id ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT ON (change_id) * FROM record_changes)),
starts AS (
    SELECT *, 0 AS turn FROM fire_records
    UNION ALL BY NAME
    (SELECT id, municipio, detected_at, frp, remark, changed_at AS created_at, actor AS created_by,
            changed_at AS updated_at, false AS is_deleted, turn
     FROM requests WHERE change_kind = 'insert' AND id NOT IN (SELECT id FROM fire_records)
     QUALIFY turn = min(turn) OVER (PARTITION BY id))),
steps AS (
    SELECT id, turn, updated_at AS changed_at,
           struct_pack(municipio, detected_at, frp, remark) AS payload,
           struct_pack(deleted_at, deleted_by, is_deleted) AS deletion
    FROM starts
    UNION ALL
    SELECT c.id, c.turn, changed_at,
           CASE change_kind
               WHEN 'update' THEN struct_pack(c.municipio, c.detected_at, c.frp, c.remark) END,
           CASE change_kind
               WHEN 'delete' THEN {deleted_at: changed_at, deleted_by: actor, is_deleted: true}
               WHEN 'restore' THEN {deleted_at: NULL, deleted_by: NULL, is_deleted: false} END
    FROM requests c JOIN starts s ON c.id = s.id AND c.turn > s.turn),
states AS (
    SELECT id, turn, changed_at, last_value(payload IGNORE NULLS) OVER history AS payload,
           last_value(deletion IGNORE NULLS) OVER history AS deletion
    FROM steps WINDOW history AS (PARTITION BY id ORDER BY turn)),
alterations AS (
    SELECT * FROM states WINDOW history AS (PARTITION BY id ORDER BY turn)
    QUALIFY payload IS DISTINCT FROM lag(payload) OVER history
         OR deletion IS DISTINCT FROM lag(deletion) OVER history)
SELECT id, payload.municipio, payload.detected_at, payload.frp, payload.remark, created_at,
       created_by, changed_at AS updated_at, updated_by,
       deletion.deleted_at, deletion.deleted_by, deletion.is_deleted
FROM alterations a JOIN starts USING (id)
QUALIFY a.turn = max(a.turn) OVER (PARTITION BY id)"""
