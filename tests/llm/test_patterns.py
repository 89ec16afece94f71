import numpy as np
import pytest

from ledgerloom.llm import pattern_packing
from ledgerloom.llm.filter_audit import filter_interactions, path_counts
from ledgerloom.llm.bitplane_clusters import component_sums, dot_products, to_planes


def test_bit_planes_give_exact_dot_products():
    vectors = np.random.default_rng(1).integers(-(1 << 26), 1 << 26, (20, 64))
    planes = to_planes(vectors, 28)
    assert (dot_products(planes, planes[:5]) == vectors @ vectors[:5].T).all()
    assert (component_sums(planes) == vectors.sum(0)).all()


def test_every_order_passes_each_level_of_the_lattice():
    reaching, leaving = path_counts(5)
    sizes = np.bitwise_count(np.arange(32))
    assert all((reaching * leaving)[sizes == k].sum() == 120 for k in range(6))


def test_interactions_refuse_more_orders_than_fit_in_the_output(spark):
    with pytest.raises(ValueError, match="filters"):
        filter_interactions(spark.range(1), {str(k): "id" for k in range(9)}, [])


def test_repeats_use_up_a_histogram_made_of_patterns():
    _, matrix = pattern_packing.patterns()
    repeats = np.zeros(matrix.shape[1])
    repeats[[3, 90, 200]] = [5, 10, 2]
    fitted = pattern_packing.fit_repeats(matrix, matrix @ repeats)
    assert (fitted >= 0).all() and np.allclose(matrix @ fitted, matrix @ repeats)


@pytest.mark.parametrize("lengths", [[], [0, 0, 2048], [1], [700, 1000, 1340] * 200, list(range(2049))], ids=["none", "ends", "one", "few kinds", "all"])
def test_places_never_overlap_and_waste_little(lengths):
    lengths = np.array(lengths, int)
    sequence, offset = pattern_packing.place(lengths, 2048)
    for k in np.unique(sequence):
        held = np.flatnonzero(sequence == k)
        held = held[np.lexsort((lengths[held], offset[held]))]
        assert (offset[held] == np.cumsum(lengths[held]) - lengths[held]).all() and lengths[held].sum() <= 2048
    assert len(np.unique(sequence)) <= 1.02 * lengths.sum() / 2048 + 1


def test_null_lengths_and_repeated_rows_are_packed(spark):
    rows = [(None, "a"), (5, "b"), (5, "b"), (-3, None)]
    packed = pattern_packing.pack_patterns(spark.createDataFrame(rows, "length long, size string"), 8).collect()
    assert sorted(r["offset"] for r in packed if r["length"] == 5) == [0, 0]
    assert len(packed) == 4 and len({r["sequence_id"] for r in packed if r["length"] == 5}) == 2
