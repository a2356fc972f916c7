"""Operators for preparing training text: filtering, de-duplication, scanning, packing.

Nothing outside this subpackage imports it.  Each operator takes DataFrames and
returns DataFrames; `eddy.llm.queries` applies them to a folder of tables.
"""
