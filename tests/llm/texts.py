"""Made-up rows for the corpus operators' tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["s0"] * len(texts))[i], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def save(spark, tmp_path, texts, sources=None):
    documents(spark, texts, sources).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)
