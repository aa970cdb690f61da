"""DuckDB SQL for the matrix queries. Expects views named after the source tables."""

PRODUCTS = """
    SELECT a.pair_id, a.row_no, b.col_no, sum(a.cell * b.cell) AS cell
    FROM matrix_cells a JOIN matrix_cells b ON a.pair_id = b.pair_id AND a.col_no = b.row_no
    WHERE a.side = 'a' AND b.side = 'b' GROUP BY a.pair_id, a.row_no, b.col_no"""

TRANSPOSES = "SELECT pair_id, side, m.col_no AS row_no, m.row_no AS col_no, cell FROM matrix_cells m"
