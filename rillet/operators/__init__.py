"""DataFrame-to-DataFrame operators, grouped by flow.

Each works on a batch DataFrame and, unless its docstring says otherwise, on
a streaming one as well.
"""
