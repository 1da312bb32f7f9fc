"""Tests that histogram passes over binned rows reuse memory across blocks."""

import multiprocessing
import pickle
import resource

import numpy as np

from fleetwatt.models import histogram_trees as trees

ROWS = 100_000


def page_faults_of_later_passes() -> int:
    fields = trees._allocate_bit_fields([np.arange(63)] * 14)
    packed_bins = np.random.default_rng(0).integers(
        4096, size=(7, ROWS), dtype=np.uint16
    )
    pickled_block = pickle.dumps(
        ((packed_bins, np.zeros(ROWS, np.uint32)), np.ones(ROWS, np.float32))
    )
    page_faults = []
    for _ in range(8):
        blocks = map(pickle.loads, [pickled_block] * 5)
        list(
            trees._build_histograms(
                blocks, [(0, fields[0], 31, 1)], [1], fields, np.uint32(1), np.uint32(1)
            )
        )
        page_faults.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
    return page_faults[-1] - page_faults[2]


def test_worker_has_few_page_faults_after_warmup():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert pool.apply(page_faults_of_later_passes) < 1000
