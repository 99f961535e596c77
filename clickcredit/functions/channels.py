"""What counts as a paid visit, an organic visit and a purchase.

A visit is paid when its UTM medium is set and is not exactly the organic
label. There is no list of paid media: 'cpc', 'email' or even 'Organic' (with
a capital) are all paid, because values are compared exactly, never trimmed
or case-folded. A NULL medium is neither paid nor organic for attribution,
yet the traffic reports tag it 'paid' (everything that is not organic).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# utm_medium value of unpaid search traffic.
ORGANIC = "organic"

# CRM status_id of a lead that ended in a sale.
PURCHASE_STATUS = 142


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: str | Column = "medium", organic: str = ORGANIC) -> Column:
    """True for a paid visit; False for organic and for a NULL medium."""
    m = _col(medium)
    return m.isNotNull() & (m != F.lit(organic))


def is_organic(medium: str | Column = "medium", organic: str = ORGANIC) -> Column:
    """True only when the medium is exactly the organic label."""
    m = _col(medium)
    return m.isNotNull() & (m == F.lit(organic))


def source_type(medium: str | Column = "medium", organic: str = ORGANIC) -> Column:
    """'organic' for organic visits, 'paid' for all others, NULL medium included."""
    return F.when(is_organic(medium, organic), F.lit("organic")).otherwise(F.lit("paid"))
