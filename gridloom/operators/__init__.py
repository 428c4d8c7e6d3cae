"""DataFrame-to-DataFrame transformations.

Grid operators use the following terminology:

* a *mask* has the columns ``(by..., i, j)``; each row marks its position as occupied. ``i`` increases downward and
  ``j`` to the right;
* *cells* are a mask with one row per position and a weight ``w``, which defaults to 1 if the column is absent;
* ``by`` lists the grouping columns that identify independent grids. Null is a valid key value;
* an *extent* bounds the grids (see :mod:`gridloom.operators.extent`). Positions outside it are treated as empty.
"""
