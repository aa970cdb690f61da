import numpy as np

from tablework.operators.matrices import CELL_SCHEMA, matrix_sizes
from tablework.plans.matrices import jobs, sql
from tablework.sources.tables import load_table
from tests.support import assert_matches_sql, collect_tuples


def test_file_based_matrix_multiplication_matches_sql(spark, tables, tmp_path):
    cells = load_table(spark, tables, "matrix_cells")
    jobs.write_pairs(cells, matrix_sizes(cells), f"{tmp_path}/pairs")
    products = jobs.multiply_pairs(
        matrix_sizes(cells), f"{tmp_path}/pairs", f"{tmp_path}/products"
    )
    assert_matches_sql(products, sql.PRODUCTS, tables)


def test_generated_files_match_returned_cells(spark, tmp_path):
    cells = collect_tuples(jobs.generate_pair(spark, 120, str(tmp_path)))
    part_files = sorted(tmp_path.glob("v0000001/1/[ab]/part-*"))
    assert len(part_files) > 2 and np.concatenate(
        [np.fromfile(path) for path in part_files]
    ).tolist() == [c[-1] for c in cells]


def test_multi_file_product_with_uneven_blocks_matches_numpy(spark, tmp_path):
    a, b = np.random.default_rng(0).random((2, 1_501, 1_501))
    a.tofile(tmp_path / "a")
    b.tofile(tmp_path / "b")
    jobs.multiply_files(
        spark, f"{tmp_path}/a", f"{tmp_path}/b", len(a), f"{tmp_path}/out"
    )
    part_files = sorted(tmp_path.glob("out/v0000001/1/product/part-*"))
    assert len(part_files) == 2
    np.testing.assert_allclose(
        np.concatenate([np.fromfile(path) for path in part_files]), (a @ b).ravel()
    )


def test_sparse_matrix_product_is_written_as_dense_file(frame, tmp_path):
    cells = frame(
        [(3, 0, 1, 2.0, "a"), (3, 1, 0, 5.0, "b"), (3, 1, 1, 7.0, "b")],
        f"{CELL_SCHEMA}, side string",
    )
    assert collect_tuples(jobs.multiply_cells(cells, str(tmp_path))) == [
        (3, 0, 0, 10.0),
        (3, 0, 1, 14.0),
    ]
    (part_file,) = tmp_path.glob("v0000001/3/product/part-*")
    assert np.fromfile(part_file).tolist() == [10, 14, 0, 0]
