"""Text and embedding preprocessing for language model training.

Nothing else in the library depends on this package. Each operator selects only the columns it
needs, so extra input columns cannot collide with its internal column names.
"""

from halfstar.session import register_module_by_value

register_module_by_value(__name__)
