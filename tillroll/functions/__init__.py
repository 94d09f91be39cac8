"""Column expressions: parsing, typing, ids, amounts and rates.

Every function takes and returns ``Column`` objects built from Spark
built-ins, so they stay inside whole-stage code generation.
"""

from tillroll.functions.columns import *
