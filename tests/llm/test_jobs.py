"""The corpus jobs on whole folders: held-out folds, empty tables and every stage of the pipeline."""

import os
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from terrabrick.llm import jobs

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
TABLES = ("documents", "labels", "pages")


def folder_with(source, scratch, **changed):
    for name in TABLES:
        rows = changed[name] if name in changed else pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(rows, f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job, parts, part, column", [
    (jobs.quality_scores, 5, 0, "quality"), (jobs.toxicity_scores, 4, 2, "toxic"), (jobs.languages, 5, 0, "lang")])
def test_held_out_documents_teach_nothing(spark, sf001, scratch, job, parts, part, column):
    """Other labels for the held-out documents change no result."""
    name = "documents" if column == "lang" else "labels"
    rows = pq.read_table(f"{sf001}/{name}.parquet")
    out = [crc32(str(i).encode()) % parts == part for i in rows["doc_id"].to_pylist()]
    other = [("xx" if column == "lang" else 1 - v) if held and v is not None else v
             for held, v in zip(out, rows[column].to_pylist())]
    assert sum(out) > 10
    at = rows.schema.get_field_index(column)
    changed = rows.set_column(at, rows.schema.field(at), pa.array(other, rows.schema.field(at).type))
    root = folder_with(sf001, scratch, **{name: changed})
    before, after = ({r.doc_id: tuple(r) for r in job(spark, d).collect()} for d in (sf001, root))
    assert before == after
    assert {i for i, r in before.items() if r[1]} == {i for i in before if crc32(str(i).encode()) % parts == part}


@needs_tokenizers
@pytest.mark.parametrize("job", [
    jobs.quality_scores, jobs.packed_sequences, jobs.languages, jobs.near_duplicates, jobs.main_texts, jobs.tokenized,
    jobs.ruled_quality, jobs.judged_urls, jobs.toxicity_scores, jobs.document_fingerprints, jobs.packed_windows,
    corpus_pipeline.run], ids=lambda f: f.__name__)
def test_empty_tables_give_no_rows(spark, sf001, scratch, job):
    empty = {name: pq.read_table(f"{sf001}/{name}.parquet").slice(0, 0) for name in TABLES}
    assert job(spark, folder_with(sf001, scratch, **empty)).count() == 0


def test_pipeline_stages_keep_rows_and_columns(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    kept, rows = documents, {r.doc_id: tuple(r) for r in documents.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == documents.columns, name
        found = {r.doc_id: tuple(r) for r in kept.collect()}
        assert 0 < len(found) <= len(rows) and found.items() <= rows.items()
        rows = found
    packed = corpus_pipeline.run(spark, sf001).groupBy("doc_id").sum("n_bytes").collect()
    assert {r[0]: r[1] for r in packed} == {i: len((r[documents.columns.index("text")] or "").encode()) for i, r in rows.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_edited_texts_of_fingerprints(spark, data_dir, name):
    """The end of each text gives way to the start of the next one, by descending id; the last is followed by the first."""
    rows = pq.read_table(f"{data_dir}/{name}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    rows.sort(key=lambda r: -r["doc_id"])
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, f"{data_dir}/{name}").collect()}
    assert len(found) == len(rows)
    for r, after in zip(rows, rows[1:] + rows[:1]):
        text, other = r["text"] or "", after["text"] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert found[r["doc_id"]].n_chars == len(text)
        assert found[r["doc_id"]].edited_sha256 == sha256(edited.encode()).hexdigest()
