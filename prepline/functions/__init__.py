"""Column expressions shared by the operators.

Everything here builds ``Column`` expressions that stay inside the JVM and
whole-stage code generation, except ``similarity`` whose Ratcliff/Obershelp
ratio runs as an Arrow-batched pandas UDF on already de-duplicated pairs.
"""
