from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm.frames import store
from quayside.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

CLEAN_DOCS = {1000 + i: generate_text(f"clean {i}", 80 + i) for i in range(30)}
LONG_TEXT = generate_text("nearly copied", 3000)
DIRTY_DOCS = {
    2000: generate_text("line", 20) * 5,
    2001: CLEAN_DOCS[1000].upper(),
    2002: LONG_TEXT,
    2003: f"{LONG_TEXT} more",
    # The email address is synthetic.
    2004: f"{generate_text('private', 90)} jo@example.org",
}
ROWS = [
    (doc_id, text, None, ["books", "web", None][index % 3])
    for index, (doc_id, text) in enumerate(
        [*make_edge_case_rows(3000), *CLEAN_DOCS.items(), *DIRTY_DOCS.items()]
    )
]


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = input_df = create_documents_df(spark, ROWS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = store(stage(spark, docs_df, None))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert {row.doc_id for row in filtered} & DIRTY_DOCS.keys() == {
        2001,
        2002,
        2003,
        2004,
    }
    assert {row.doc_id for row in deduplicated} & DIRTY_DOCS.keys() == {2002, 2004}
    assert len({row.text for row in deduplicated}) == len(deduplicated) == len(redacted)
    texts = {row.doc_id: row.text for row in redacted}
    assert CLEAN_DOCS.items() <= texts.items() and texts[2004].endswith(" [EMAIL]")
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected_tokens = Counter(
        (row.doc_id, *tokenizer.encode(row.text).ids) for row in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected_tokens


def test_output_is_empty_when_all_documents_are_filtered_out(spark, folder_of):
    assert (
        corpus_pipeline.run(spark, folder_of([(1, None), (2, "too short")])).count()
        == 0
    )
