"""Small documents made up for the tests, with odd rows among them."""

EXTRA = {name: f"own {name}" for name in ("id", "first", "range", "copies", "count", "score", "found", "lines_dropped")}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, key string, part int" + "".join(f", {name} string" for name in EXTRA)


def documents(spark, texts, start=0):
    """One row per text; the columns from `row` on are extra ones, whose names operators
    might use themselves."""
    rows = [(start + i, t, None, "s", len(t or ""), 7, "k", 3, *EXTRA.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n", "a", "...", "Ünïcödé 你好 🙂", "x" * 70_000, "word " * 20_000, "same text", "same text"]
