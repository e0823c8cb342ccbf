"""DataFrame -> DataFrame operators; column names are parameters.

* ``columns``      checked drops and renames
* ``duplicates``   keep-first, repeated rows, ranked copies, key repeat profiles
* ``fill``         filling gaps from rows of the same key, and the gap/peer pairs
* ``running``      running totals per entity in time order, also over a join
* ``profile``      missing and present counts, stored types, numbers kept as text
* ``quantiles``    exact and approximate quantiles, fences, outlier removal, box figures
* ``correlation``  correlation matrices and least-squares lines
* ``frequency``    value counts, top-k, scatter points, head and tail
"""
