import os

import corpus_pipeline
from tideline.llm.storage import materialise


def test_stages_keep_columns_and_clean_documents(spark, documents):
    words = "river rose in spring and people moved their boats to higher ground before first warm rain came down from hills while children watched".split()
    prose = [" ".join(words[i:] + words[:i]) + f" number {i} of many, which is a different text again." for i in range(20)]
    rows = [*enumerate(prose), (100, prose[3]), (101, "a | b | " * 40), (102, None), (5, prose[5]), (103, prose[0][::-1] + " token = 0123456789abcdef0123 ")]  # the credential is made up
    docs = documents(rows)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, ""), "test")
        assert docs.columns == columns, name
        if name == "near-duplicate removal":
            assert sorted(r.doc_id for r in docs.collect()) == [*range(20), 103]
    assert all("0123456789abcdef0123" not in r.text for r in docs.collect())
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded.where("n_tokens * 4 <> octet_length(token_ids)").count() == 0 and encoded.count() == docs.count()


def test_whole_run(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 100
