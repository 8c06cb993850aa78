"""Python workers keep no memory that a finished step has freed."""

import resource

from txnwatch.llm.tables import releasing


def resident() -> int:
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * resource.getpagesize()


def test_a_finished_step_leaves_no_freed_memory_behind():
    kept = []

    def step(batches):
        for size in batches:
            pieces = [bytes(size) for _ in range(100_000)]
            kept.append(bytes(size))  # behind the pieces, so that the heap can't shrink from its end
            del pieces
            yield resident()

    held, = releasing(step)(iter([1_000]))
    assert resident() < held - 50_000_000
