"""Row-level expressions.

Most are Spark SQL strings for ``selectExpr``, ``where`` and ``expr``. A string reaches the JVM in
one Py4J call, whereas a tree of Column objects takes several calls per node.
"""
