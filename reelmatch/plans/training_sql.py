"""DuckDB SQL for the model's training data."""

RATING_TRIPLES = "SELECT uid, mid, score FROM ratings WHERE isfinite(score)"
