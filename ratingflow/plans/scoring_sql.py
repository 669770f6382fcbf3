"""DuckDB SQL equivalents of the `ratingflow.plans.scoring` queries that do not require pixel data."""

from ratingflow.plans.deliveries_sql import DELIVERED_REVIEWS


def _select_layer_sql(layer_name: str) -> str:
    units = "list({'bias': bias::DOUBLE, 'weights': weights::DOUBLE[]} ORDER BY unit)"
    return f"(SELECT {units} FROM model_layers WHERE layer = '{layer_name}') AS {layer_name}"


def _apply_layer_sql(layer_name: str, inputs: str) -> str:
    return f"list_transform({layer_name}, lambda unit: unit.bias + list_inner_product(unit.weights, {inputs}))"


_ZERO_VECTOR = "list_resize([]::DOUBLE[], 32, 0)"
_PAIRS = f"""
    WITH embedded AS (
        SELECT user_id, item_id, u.mf_vec::DOUBLE[] AS user_mf, i.mf_vec::DOUBLE[] AS item_mf,
               coalesce(u.nn_vec::DOUBLE[], {_ZERO_VECTOR}) || coalesce(i.nn_vec::DOUBLE[], {_ZERO_VECTOR}) AS joint,
               {_select_layer_sql("interaction")}
        FROM (SELECT DISTINCT user_id, item_id FROM reviews)
        LEFT JOIN model_embeddings u ON u.kind = 'user' AND u.entity_id = user_id
        LEFT JOIN model_embeddings i ON i.kind = 'item' AND i.entity_id = item_id),
    pairs AS (
        SELECT user_id, item_id, user_mf IS NOT NULL AS user_known, item_mf IS NOT NULL AS item_known,
               coalesce(list_inner_product(user_mf, item_mf) / nullif(sqrt(
                   list_inner_product(user_mf, user_mf) * list_inner_product(item_mf, item_mf)), 0), 0) AS affinity,
               list_transform({_apply_layer_sql("interaction", "joint")}, lambda x: greatest(x, 0)) AS features
        FROM embedded)"""
_PAIR_JOIN_CONDITION = "r.user_id IS NOT DISTINCT FROM p.user_id AND r.item_id IS NOT DISTINCT FROM p.item_id"

COSINE_AFFINITY = f"""{_PAIRS}
    SELECT review_id, user_known, item_known, affinity FROM reviews r JOIN pairs p ON {_PAIR_JOIN_CONDITION}"""

INTERACTION_FEATURES = f"""{_PAIRS}
    SELECT user_id, item_id, features FROM pairs WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""

IDS_ONLY_PREDICTIONS = f"""{_PAIRS},
    paths AS (
        SELECT hidden.bias::DOUBLE AS bias, hidden.weights, top.weights[hidden.unit + 1]::DOUBLE AS onward,
               top.bias::DOUBLE AS top_bias
        FROM model_layers hidden JOIN model_layers top ON hidden.layer = 'ids_hidden' AND top.layer = 'ids_out'),
    effects AS (
        SELECT place, sum(weight * onward) AS effect
        FROM (SELECT onward, unnest(weights)::DOUBLE AS weight, generate_subscripts(weights, 1) AS place FROM paths)
        GROUP BY place)
    SELECT review_id,
           list_inner_product([affinity] || features, (SELECT list(effect ORDER BY place) FROM effects))
               + (SELECT sum(bias * onward) + max(top_bias) FROM paths) AS prediction
    FROM reviews r JOIN pairs p ON {_PAIR_JOIN_CONDITION}"""

COLD_START_REPORT = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
           u.entity_id IS NOT NULL AS user_known, i.entity_id IS NOT NULL AS item_known, count(*) AS n_reviews,
           count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(*) / sum(count(*)) OVER (PARTITION BY received_day) AS share
    FROM {DELIVERED_REVIEWS}
    LEFT JOIN model_embeddings u ON u.kind = 'user' AND u.entity_id = user_id
    LEFT JOIN model_embeddings i ON i.kind = 'item' AND i.entity_id = item_id
    GROUP BY received_day, user_known, item_known"""
