"""End-to-end corpus pipeline tests on synthetic data with a fake insult and a fake credential."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse import scratch
from tallyhouse.llm.corpus import SCHEMAS
from tests.awkward import to_arrow_table
from tests.llm.samples import words
from tests.test_recovery import simulate_executor_loss


def write_corpus(corpus_dir, texts, toxic_flags):
    docs = [
        (n, text, None, "web", len(text) if text else None)
        for n, text in enumerate(texts)
    ]
    labels = [(n, 1, flag) for n, flag in enumerate(toxic_flags)]
    for name, rows in {"documents": docs + docs[:3], "labels": labels}.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage_despite_executor_loss(
    spark, chance, token_ids, tmp_path, monkeypatch
):
    filler = words(chance, 200)
    toxic_flags = [int(n % 4 == 0) for n in range(200)]
    texts = [
        " ".join(chance.sample(filler, 40) + ["blarg"] * flag) for flag in toxic_flags
    ]
    expected = {n: text for n, text in enumerate(texts) if not toxic_flags[n]}
    texts += [f"{texts[1]} again", "blarg", "my password=hunter2hunter2", None, ""]
    # Its only near-duplicate is toxic, so it is kept only if toxicity filtering precedes dedup.
    texts += [texts[0].removesuffix(" blarg")]
    expected |= {202: "my password=<SECRET>", 203: "", 204: "", 205: texts[205]}
    original_store = scratch._stored_at

    def store_with_executor_loss(path, df):
        stored_df = original_store(path, df)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(scratch, "_stored_at", store_with_executor_loss)
    packed = {}
    for piece in sorted(
        corpus_pipeline.run(spark, write_corpus(tmp_path, texts, toxic_flags)).collect()
    ):
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert packed == {n: [*token_ids(text), 1] for n, text in expected.items()}


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
