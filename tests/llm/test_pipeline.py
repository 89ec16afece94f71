import corpus_pipeline

# Made-up texts: prose that the classifier accepts, and noise that it rejects.
PROSE = "The harbour was quiet that morning, and the boats lay still.\nNobody spoke of the storm that had passed in the night."
NOISE = "$$$ ### @@@ 0000 1111 ### $$$\n%%% 99 99 99 99 ### @@@ !!!"


def _prose(k):
    return PROSE + " " + " ".join(f"word{k}x{n}" for n in range(30))


def _rows(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_quality_is_decided_per_row(spark, documents, tmp_path):
    labelled = [(k, PROSE if k % 2 else NOISE) for k in range(40)]
    spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, PROSE), (None, NOISE), (100, PROSE), (100, NOISE), (101, PROSE), (101, PROSE)]
    docs = documents(labelled + odd)
    got = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert _rows(got) == sorted([r for r in labelled + odd if r[1] == PROSE], key=str)


def test_deduplication_is_decided_per_row(spark, documents):
    a, b, c, d, e = map(_prose, range(5))
    near = a + " more"
    rows = [(None, b), (None, c), (None, c), (7, a), (7, a), (7, d), (3, d), (None, d), (9, e), (9, near)]
    docs = documents(rows)
    exact = corpus_pipeline.distinct_documents(spark, docs, "")
    assert exact.columns == docs.columns
    assert _rows(exact) == sorted([(None, b), (None, c), (7, a), (3, d), (9, e), (9, near)], key=str)
    without_near = sorted([(None, b), (None, c), (7, a), (3, d), (9, e)], key=str)
    assert _rows(corpus_pipeline.dissimilar_documents(spark, docs, "")) == without_near
    assert _rows(corpus_pipeline.dissimilar_documents(spark, exact, "")) == without_near


def test_the_longest_of_equal_texts_stays_and_columns_keep_their_values(spark):
    """A column named like the key that a stage adds for itself passes through; so do empty and null texts."""
    a, b = _prose(1), _prose(2)
    rows = [(1, a, "p"), (2, a.replace(" ", "  "), "q"), (None, a, "r"), (5, b, "s"), (4, b, "t"), (None, None, "u"), (6, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Row_Key string")
    exact = corpus_pipeline.distinct_documents(spark, docs, "")
    assert exact.columns == docs.columns
    assert {tuple(r) for r in exact.collect()} == {rows[1], rows[4], rows[6]}
    near = corpus_pipeline.dissimilar_documents(spark, docs, "")
    assert near.columns == docs.columns
    assert {tuple(r) for r in near.collect()} == {rows[0], rows[4], rows[5], rows[6]}
