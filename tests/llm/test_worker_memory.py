import weakref
from types import SimpleNamespace

import pyarrow as pa

from stayline.llm import tasks, tokens
from tests.llm.corpora import tokenizer_path


def test_worker_evicts_cached_tokenizer_when_a_task_does_not_use_it(spark):
    def run_task(batch_fn):
        stub_df = SimpleNamespace(
            sparkSession=spark, mapInArrow=lambda task, _: list(task(iter([])))
        )
        tasks.map_batches(stub_df, batch_fn, pa.schema({"id": pa.int64()}))

    def use_encoder(batches):
        encoder_refs.append(
            weakref.ref(tokens.get_encoder(tokens.read_tokenizer(tokenizer_path())))
        )
        yield from batches

    encoder_refs = []
    run_task(use_encoder)
    run_task(use_encoder)
    assert encoder_refs[0]() is encoder_refs[1]() is not None
    run_task(iter)
    assert encoder_refs[0]() is None
