"""Explicit schemas for the stored tables. Readers never use schema inference."""

RECS_TYPE = "array<struct<mid:bigint,score:double>>"

MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

ACCOUNT_COLUMNS = ("username", "uid", "is_first", "created_ms", "pref_genres")

TABLE_SCHEMAS = {
    # Service collections.
    "movies": "mid bigint, "
    + ", ".join(f"{column} string" for column in MOVIE_TEXT_COLUMNS),
    "ratings": "uid bigint, mid bigint, score double, ts bigint",
    "movie_tags": "uid bigint, mid bigint, tag string, ts bigint",
    "accounts": (
        "username string, uid bigint, is_first boolean, created_ms bigint, "
        "pref_genres array<string>"
    ),
    # Incoming files, messages and requests. `seq` is the arrival sequence number.
    "import_lines": "file_name string, line string",
    "service_log": "seq bigint, line string",
    "rating_topic": "seq bigint, payload string",
    "service_calls": (
        "seq bigint, called_ms bigint, route string, username string, uid bigint, mid bigint, "
        "score double, arg string"
    ),
    # Calls already applied to a snapshot's tags and preferences.
    "applied_tag_calls": "seq bigint",
    "applied_pref_calls": "seq bigint",
    # Calls on any route that were applied or rejected in call order.
    "applied_write_calls": "seq bigint",
    # Ratings and deletes (null score) applied to the statistics but not to the ratings table.
    "counted_rating_calls": (
        "seq bigint, uid bigint, mid bigint, score double, ts bigint, called_ms bigint"
    ),
    # Each user's most recent accepted rating requests, newest first.
    "recent_ratings": (
        "uid bigint, events array<struct<"
        "seq:bigint,mid:bigint,score:double,ts:bigint,called_ms:bigint>>"
    ),
    # Model state.
    "movie_vectors": "mid bigint, features array<double>",
    "user_vectors": "uid bigint, features array<double>",
    "model_info": "model_rank int",
    "movie_neighbours": f"mid bigint, recs {RECS_TYPE}",
    # Model-based neighbours are all pairs of unit vectors with similarity above a threshold.
    # `neighbour_heads` caches each movie's top neighbours.
    "neighbour_info": "threshold double, head_size int",
    "neighbour_heads": f"mid bigint, recs {RECS_TYPE}",
    "neighbour_vectors": "id bigint, features array<double>",
    "genre_profiles": "mid bigint, profile bigint",
    "profile_similarity": "profile bigint, sim_profile bigint, score double",
    "hashed_genre_profiles": "mid bigint, profile bigint",
    "hashed_profile_similarity": "profile bigint, sim_profile bigint, score double",
    "user_recs": f"uid bigint, recs {RECS_TYPE}",
    "user_lists": f"uid bigint, offline_recs {RECS_TYPE}, stream_recs {RECS_TYPE}",
    "model_tuning": (
        "model_rank int, reg double, rmse double, baseline_rmse double, n_rows bigint, "
        "n_train bigint, n_test bigint, n_scored bigint, is_best boolean"
    ),
    # Popularity tables.
    "rating_counts": "mid bigint, n_ratings bigint",
    "monthly_rating_counts": "yearmonth int, mid bigint, n_ratings bigint",
    "average_scores": "mid bigint, avg_score double, n_scored bigint, score_sum double",
    "genre_top_movies": f"genre string, recs {RECS_TYPE}",
    # Search index.
    "search_documents": (
        "mid bigint, name string, descri string, genres string, actors string, "
        "directors string, tags string"
    ),
    "search_postings": (
        "field_name string, term string, mid bigint, tf bigint, doc_len bigint, df bigint"
    ),
    "search_fields": "field_name string, n_docs bigint, avg_doc_len double",
    "feed_look_alikes": f"mid bigint, recs {RECS_TYPE}",
    # Record counts for the collections published in a release.
    "manifest": "store string, collection string, n_records bigint",
}
