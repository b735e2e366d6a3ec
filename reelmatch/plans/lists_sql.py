"""DuckDB SQL for the plans over stored recommendation lists."""

from reelmatch.plans.inputs_sql import (
    NEIGHBOUR_ENTRIES,
    OFFLINE_ENTRIES,
    STREAM_ENTRIES,
    TOPIC_EVENTS,
)

SIMILARITY_EDGES = """
    SELECT mid, pos, item.mid AS sim_mid, item.score AS score
    FROM (
        SELECT mid, generate_subscripts(recs, 1) AS pos, unnest(recs) AS item FROM movie_neighbours
    )
"""

REVERSE_NEIGHBOURS = f"""
    SELECT mid, count(*) AS n_recs,
           list(struct_pack(mid := owner, score := score) ORDER BY score DESC, owner) AS recs
    FROM {NEIGHBOUR_ENTRIES} GROUP BY mid
"""

TOP_STREAM_RECS = (
    f"SELECT owner AS uid, pos, mid, score FROM {STREAM_ENTRIES} WHERE pos <= 6"
)

UNSEEN_OFFLINE_RECS = f"""
    SELECT owner AS uid, mid, row_number() OVER (PARTITION BY owner ORDER BY e.pos) AS pos, score
    FROM {OFFLINE_ENTRIES} e ANTI JOIN ratings r ON r.uid = e.owner AND r.mid = e.mid
"""

NEIGHBOUR_RECIPROCITY = f"""
    SELECT e.owner AS mid, e.mid AS sim_mid, e.score, coalesce(back.score, 0) AS reverse_score
    FROM {NEIGHBOUR_ENTRIES} e
    LEFT JOIN {NEIGHBOUR_ENTRIES} back ON back.owner = e.mid AND back.mid = e.owner
"""

RECOMMENDATION_REASONS = f"""
    WITH recs AS (SELECT owner AS uid, mid FROM {OFFLINE_ENTRIES}),
    links AS (
        SELECT recs.uid, recs.mid, e.mid AS linked, e.score, e.pos
        FROM recs JOIN {NEIGHBOUR_ENTRIES} e ON e.owner = recs.mid AND e.mid <> recs.mid
        SEMI JOIN ratings r ON r.uid = recs.uid AND r.mid = e.mid
    )
    SELECT uid, mid, arg_min(linked, pos) AS because_mid, coalesce(max(score), 0) AS similarity,
           count(linked) AS n_links
    FROM recs LEFT JOIN links USING (uid, mid) GROUP BY uid, mid
"""

OFFLINE_LIST_QUALITY = f"""
    WITH liked AS (
        SELECT uid, mid FROM {TOPIC_EVENTS}
        GROUP BY uid, mid HAVING last(score ORDER BY ts, seq) > 3
    ),
    listed AS (
        SELECT owner AS uid, count(*) AS n_listed, count(liked.mid) AS n_found,
               min(pos) FILTER (liked.mid IS NOT NULL) AS first_found_pos
        FROM {OFFLINE_ENTRIES} e LEFT JOIN liked ON liked.uid = owner AND liked.mid = e.mid
        WHERE pos <= 20 GROUP BY owner
    )
    SELECT uid, n_listed, n_liked, n_found, n_found / n_listed AS list_precision,
           n_found / n_liked AS list_recall, first_found_pos
    FROM listed JOIN (SELECT uid, count(*) AS n_liked FROM liked GROUP BY uid) USING (uid)
"""

CATALOGUE_EXPOSURE = f"""
    SELECT *, n_offline + n_stream + n_similar = 0 AS never_listed
    FROM (
        SELECT mid,
            (SELECT count(*) FROM ratings r WHERE r.mid = m.mid) AS n_ratings,
            (SELECT count(*) FROM {OFFLINE_ENTRIES} e WHERE e.mid = m.mid) AS n_offline,
            (SELECT count(*) FROM {STREAM_ENTRIES} e WHERE e.mid = m.mid) AS n_stream,
            (SELECT count(*) FROM {NEIGHBOUR_ENTRIES} e WHERE e.mid = m.mid) AS n_similar
        FROM (SELECT DISTINCT mid FROM movies) m
    )
"""
