import os
from pathlib import Path

from stayline.llm import components
from stayline.llm.jvm_memory import release_jvm_memory
from stayline.sources.workspace import ScratchSpace


def test_freed_off_heap_memory_is_returned_to_os(spark):
    def get_rss_bytes():
        return int(Path(jvm_proc_dir, "statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    jvm_proc_dir = spark._jvm.java.io.File("/proc/self").getCanonicalPath()
    unsafe_platform = spark._jvm.org.apache.spark.unsafe.Platform
    blocks = [unsafe_platform.allocateMemory(100_000) for _ in range(1000)]
    for block in blocks:
        unsafe_platform.setMemory(block, 1, 100_000)
    # Keep every tenth block allocated so libc cannot return the freed ones to the OS on its own.
    for block in set(blocks) - set(blocks[9::10]):
        unsafe_platform.freeMemory(block)
    rss_before = get_rss_bytes()
    release_jvm_memory(spark)
    released_bytes = rss_before - get_rss_bytes()
    for block in blocks[9::10]:
        unsafe_platform.freeMemory(block)
    assert released_bytes > 40_000_000


def test_each_graph_contraction_step_releases_memory(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr(components, "release_jvm_memory", release_calls.append)
    with ScratchSpace(spark, "trial") as scratch:
        components_df = components.connected_components(
            spark.range(3).selectExpr("id", "id + 1"), scratch
        )
        assert components_df.select("component").distinct().count() == 1
    assert len(release_calls) == 3
