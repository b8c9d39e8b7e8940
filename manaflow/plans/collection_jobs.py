"""Jobs over collection change requests and account signups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.operators import collection as CO
from manaflow.operators import signups as SU
from manaflow.operators.normalize import ONE_PER_ID_TIE_BREAK, one_record_per_id
from manaflow.session import new_run_folder
from manaflow.sources import inputs
from manaflow.sources.warehouse import Warehouse


def _requests(spark, folder):
    return inputs.stored(spark, folder, "collection_requests")


def _collection_inputs(spark, folder):
    s = lambda name: inputs.stored(spark, folder, name)
    return _requests(spark, folder), s("accounts"), s("stored_cards"), s("stored_sets")


def collection_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.collection_items(_requests(spark, folder))


def encode_collection_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.encode_collection_payload(_requests(spark, folder))


def resolve_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.resolve_users(_requests(spark, folder), inputs.stored(spark, folder, "accounts"))


def validate_collection_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.validate_collection_requests(*_collection_inputs(spark, folder))


def apply_collection_deltas_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.collection_deltas(*_collection_inputs(spark, folder))


def collection_set_progress_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.collection_set_progress(*(inputs.stored(spark, folder, name) for name in (
        "stored_collection", "stored_cards", "stored_sets")))


def validate_signups_job(spark: SparkSession, folder: str) -> DataFrame:
    return SU.validate_signups(inputs.stored(spark, folder, "signup_requests"),
                               inputs.stored(spark, folder, "accounts"))


def signup_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append accounts for accepted signups to a warehouse over the snapshot; returns them."""
    wh = Warehouse.from_snapshot(spark, folder, new_run_folder(spark, "signup-accounts"))
    new = SU.signup_accounts(inputs.stored(spark, folder, "signup_requests"), wh.read("account"))
    written = wh.append("account", new.withColumn("created_at", F.current_timestamp()))
    return written.select("id", "uid", "username")


RESOLVE_USERS_SQL = """
WITH r AS (SELECT DISTINCT request_id, username FROM collection_requests),
a AS (SELECT lower(username) AS name, min(id) AS user_id FROM accounts GROUP BY 1)
SELECT r.request_id, r.username, a.user_id FROM r LEFT JOIN a ON lower(r.username) = a.name
"""

VALIDATE_SIGNUPS_SQL = """
WITH r AS (SELECT DISTINCT request_id, username, password_length FROM signup_requests),
c AS (
  SELECT r.*, username IS NULL OR length(username) < 6 AS short_name,
         password_length IS NULL OR password_length < 6 AS short_pass,
         lower(username) IN (SELECT lower(username) FROM accounts) AS held
  FROM r
),
f AS (SELECT lower(username) AS name, min(request_id) AS first FROM c
      WHERE NOT short_name AND NOT short_pass AND NOT held GROUP BY 1),
d AS (
  SELECT c.request_id, c.username,
         CASE WHEN short_name THEN 'username_length' WHEN short_pass THEN 'password_length'
              WHEN held OR c.request_id <> f.first THEN 'taken' END AS reason
  FROM c LEFT JOIN f ON lower(c.username) = f.name
)
SELECT request_id, username, reason IS NULL AS accepted, reason FROM d
"""

COLLECTION_ITEMS_SQL = """
WITH r AS (SELECT DISTINCT request_id, username, payload FROM collection_requests),
l AS (SELECT request_id, username, js, json_type(js, '$.ids') = 'ARRAY' AS listed
      FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS js FROM r)),
e AS (SELECT request_id, username, js, unnest(range(CAST(json_array_length(js, '$.ids') AS BIGINT))) AS i
      FROM l WHERE listed),
x AS (SELECT request_id, username, CAST(i + 1 AS INTEGER) AS item_pos,
             json_extract(js, '$.ids[' || i || ']') AS el FROM e),
t AS (SELECT *, coalesce(json_type(el) = 'ARRAY', false) AS is_arr,
             CASE WHEN json_type(el) = 'ARRAY' THEN json_array_length(el) END AS n,
             json_type(el, '$[0]') AS t0, json_type(el, '$[1]') AS t1, json_type(el, '$[2]') AS t2,
             json_extract_string(el, '$[0]') AS s0, json_extract_string(el, '$[1]') AS s1,
             json_extract_string(el, '$[2]') AS s2
      FROM x),
v AS (SELECT request_id, username, item_pos,
             CASE WHEN is_arr AND t0 = 'VARCHAR' THEN s0 END AS set_code,
             CASE WHEN is_arr AND t1 = 'VARCHAR' THEN s1 END AS card_id,
             CASE WHEN NOT is_arr THEN NULL
                  WHEN t2 IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s2 AS BIGINT)
                  WHEN t2 = 'DOUBLE' AND TRY_CAST(s2 AS DOUBLE) = floor(TRY_CAST(s2 AS DOUBLE))
                    THEN TRY_CAST(TRY_CAST(s2 AS DOUBLE) AS BIGINT)
                  WHEN t2 = 'VARCHAR' AND regexp_full_match(s2, '[+-]?[0-9]+')
                    THEN TRY_CAST(s2 AS BIGINT) END AS amount,
             n
      FROM t)
SELECT request_id, username, item_pos, set_code, card_id, amount,
       coalesce(n = 3 AND set_code IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL,
                false) AS well_formed
FROM v
UNION ALL
SELECT request_id, username, NULL, NULL, NULL, NULL, false FROM l WHERE listed IS NOT TRUE
"""

_CHECKED_SQL = f"""
items AS ({COLLECTION_ITEMS_SQL}), users AS ({RESOLVE_USERS_SQL}),
k AS (SELECT s.shorthand AS set_code, c.source_id AS card_id, min(c.id) AS stored_card_id
      FROM stored_cards c JOIN stored_sets s ON c.card_set_id = s.id GROUP BY 1, 2),
ik AS (SELECT i.*, k.stored_card_id FROM items i
       LEFT JOIN k ON i.set_code = k.set_code AND i.card_id = k.card_id),
pr AS (SELECT request_id, count(item_pos) AS n_items, bool_and(well_formed) AS ok,
              bool_and(stored_card_id IS NOT NULL) AS found FROM ik GROUP BY 1),
st AS (SELECT u.request_id, u.user_id, coalesce(pr.n_items, 0) AS n_items,
              CASE WHEN NOT coalesce(ok, true) THEN 'malformed'
                   WHEN u.user_id IS NULL THEN 'unknown_user'
                   WHEN NOT coalesce(found, true) THEN 'unknown_card' END AS reason
       FROM users u LEFT JOIN pr USING (request_id)),
deltas AS (SELECT ik.user_id_, ik.stored_card_id AS card_id, CAST(sum(amount) AS BIGINT) AS quantity,
                  count(*) AS n_items
           FROM (SELECT ik.*, st.user_id AS user_id_ FROM ik JOIN st USING (request_id)
                 WHERE st.reason IS NULL) ik
           GROUP BY 1, 2)
"""

VALIDATE_COLLECTION_REQUESTS_SQL = f"""WITH {_CHECKED_SQL}
SELECT request_id, user_id, n_items, reason IS NULL AS accepted, reason FROM st
"""

APPLY_COLLECTION_DELTAS_SQL = f"""WITH {_CHECKED_SQL}
SELECT user_id_ AS user_id, card_id, quantity, n_items FROM deltas
"""

COLLECTION_UPDATE_BATCH_SQL = f"""WITH {_CHECKED_SQL}
SELECT coalesce(b.user_id, d.user_id_) AS user_id, coalesce(b.card_id, d.card_id) AS card_id,
       CAST(coalesce(b.quantity, 0) + coalesce(d.quantity, 0) AS BIGINT) AS quantity
FROM stored_collection b FULL JOIN deltas d ON b.user_id = d.user_id_ AND b.card_id = d.card_id
"""

COLLECTION_SET_PROGRESS_SQL = """
WITH sizes AS (SELECT card_set_id, count(DISTINCT source_id) AS set_cards FROM stored_cards GROUP BY 1),
owned AS (
  SELECT q.user_id, c.card_set_id, c.source_id, sum(q.quantity) AS quantity
  FROM stored_collection q JOIN stored_cards c ON c.id = q.card_id GROUP BY ALL HAVING sum(q.quantity) > 0
)
SELECT o.user_id, s.id AS set_id, s.shorthand, count(*) AS owned_cards, CAST(sum(o.quantity) AS BIGINT) AS copies,
       any_value(z.set_cards) AS set_cards, count(*) / any_value(z.set_cards) AS completion
FROM owned o JOIN stored_sets s ON s.id = o.card_set_id JOIN sizes z ON z.card_set_id = s.id GROUP BY 1, 2, 3
"""


def collection_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.collection_history(*(inputs.stored(spark, folder, name) for name in (
        "collection_requests", "accounts", "stored_cards", "stored_sets", "stored_collection")))


def collection_missing_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.missing_parts(*(inputs.stored(spark, folder, name) for name in (
        "stored_collection", "stored_cards", "stored_parts")))


def explain_rejected_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.explain_rejected_items(*_collection_inputs(spark, folder), one_record_per_id(inputs.card_feed(spark, folder)))


COLLECTION_HISTORY_SQL = f"""
WITH v AS ({VALIDATE_COLLECTION_REQUESTS_SQL}), i AS ({COLLECTION_ITEMS_SQL}),
k AS (SELECT s.shorthand AS set_code, c.source_id AS card_id, min(c.id) AS id
      FROM stored_cards c JOIN stored_sets s ON s.id = c.card_set_id GROUP BY ALL),
r AS (SELECT request_id, any_value(received_at) AS received_at FROM collection_requests GROUP BY ALL),
b AS (SELECT user_id, card_id, sum(quantity) AS quantity FROM stored_collection GROUP BY ALL),
n AS (SELECT i.request_id, i.item_pos, v.user_id, k.id AS card_id, r.received_at, i.amount
      FROM i JOIN v USING (request_id) JOIN k USING (set_code, card_id) JOIN r USING (request_id) WHERE v.accepted)
SELECT n.*, CAST(coalesce(b.quantity, 0) + sum(amount) OVER (
         PARTITION BY n.user_id, n.card_id ORDER BY received_at, request_id, item_pos) AS BIGINT) AS balance
FROM n LEFT JOIN b ON b.user_id = n.user_id AND b.card_id = n.card_id
"""

COLLECTION_MISSING_PARTS_SQL = """
WITH o AS (SELECT q.user_id, c.source_id FROM stored_collection q JOIN stored_cards c ON c.id = q.card_id
           GROUP BY ALL HAVING sum(q.quantity) > 0),
l AS (SELECT DISTINCT c.source_id, p.component, p.related_card FROM stored_parts p JOIN stored_cards c ON c.id = p.card_id),
w AS (SELECT o.user_id, l.component, l.related_card, count(*) AS needed_by FROM o JOIN l USING (source_id) GROUP BY ALL)
SELECT user_id, component, related_card,
       (SELECT arg_min(name, id) FROM stored_cards c WHERE c.source_id = w.related_card) AS name, needed_by
FROM w WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.user_id = w.user_id AND o.source_id = w.related_card)
AND NOT EXISTS (SELECT 1 FROM o JOIN stored_cards a ON a.source_id = o.source_id
                JOIN stored_cards b ON b.oracle_id = a.oracle_id
                WHERE o.user_id = w.user_id AND b.source_id = w.related_card)
"""

EXPLAIN_REJECTED_ITEMS_SQL = f"""
WITH v AS ({VALIDATE_COLLECTION_REQUESTS_SQL}), i AS ({COLLECTION_ITEMS_SQL}),
s AS (SELECT c.id, c.source_id, s.shorthand AS code FROM stored_cards c JOIN stored_sets s ON s.id = c.card_set_id),
u AS (SELECT i.* FROM i JOIN v USING (request_id) WHERE v.reason = 'unknown_card'
      AND NOT EXISTS (SELECT 1 FROM s WHERE s.code = i.set_code AND s.source_id = i.card_id)),
a AS (SELECT source_id, arg_min(code, id) AS code FROM s GROUP BY ALL),
b AS (SELECT lower(source_id) AS low, arg_min(code, id) AS code, arg_min(source_id, id) AS source_id FROM s GROUP BY ALL),
f AS (SELECT id, "set" FROM card_feed WHERE id NOT IN (SELECT source_id FROM stored_cards)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY collector_number NULLS FIRST,
        image_uris.normal NULLS FIRST, flavor_text NULLS FIRST, {ONE_PER_ID_TIE_BREAK}) = 1),
c AS (SELECT lower(id) AS low, min(id) AS id, arg_min("set", id) AS code FROM f GROUP BY ALL)
SELECT u.request_id, u.item_pos, u.set_code, u.card_id,
       CASE WHEN a.code IS NOT NULL THEN 'wrong_set' WHEN b.code IS NOT NULL THEN 'wrong_case'
            WHEN c.code IS NOT NULL THEN 'not_loaded' ELSE 'unknown' END AS cause,
       coalesce(a.code, b.code, c.code) AS right_set,
       CASE WHEN a.code IS NOT NULL THEN a.source_id WHEN b.code IS NOT NULL THEN b.source_id ELSE c.id END AS right_card
FROM u LEFT JOIN a ON a.source_id = u.card_id LEFT JOIN b ON b.low = lower(u.card_id) LEFT JOIN c ON c.low = lower(u.card_id)
"""
