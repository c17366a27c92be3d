"""Column expressions over JSON text and VARIANT values.

Everything here builds Spark ``Column`` objects; nothing runs Python per row.
``json`` reads typed values out of JSON; ``status`` holds the connector's
rules for response outcomes, page totals and logins.
"""

from pagewise.functions import json, status

__all__ = ["json", "status"]
