"""DataFrame transformations used to build the reports.

By convention, a ``trips`` argument has the schema of
:func:`tripflow.operators.prepare.canonical_trips`, ``raw`` follows :data:`tripflow.schema.TRIPS`
and ``zones`` follows :data:`tripflow.schema.ZONES`.
"""
