"""Business rules that define what the mart counts as a sale."""

from collections.abc import Iterable
from dataclasses import dataclass, fields
from typing import Self

# Placeholder for a missing code in the mart.
UNKNOWN = "?"
# Sentinel that the order system writes to a service id column when there is no service.
NO_SERVICE = "NULL"
# The status code of a cancelled line.
CANCELLED = "CNCLED"


@dataclass(frozen=True)
class Rules:
    """Codes and tolerances used by staging. Override values with ``dataclasses.replace``."""

    # Line types, actions and product types excluded from sales; case-insensitive.
    excluded_line_types: tuple[str, ...] = ("DISCOUNT", "DISCOUNTAMEND", "PPVADD")
    excluded_actions: tuple[str, ...] = ("MO",)
    excluded_product_types: tuple[str, ...] = ("DTV PV BONUS", "TALK USAGE")
    ignored_action_type: str = "IGNORE"

    # Allowed clock skew between the systems that timestamp lines, units and subscriptions.
    unit_grace_seconds: int = 3
    subscription_tolerance_seconds: int = 3

    # A priceable unit's reference_id starts with a catalogue id of this length.
    catalogue_id_length: int = 5

    # Slots whose product is taken from the priceable unit; case-sensitive.
    override_slots: tuple[str, ...] = ("type_73", "type_74")
    # Actions that never open a subscription; case-sensitive.
    exempt_actions: tuple[str, ...] = ("INDIRECT", "VISITEXIST", "UK")

    # Maximum number of levels to search up the service hierarchy for a line's account.
    ancestor_hops: int = 2
    # Account category used as a tie-breaker for orders with several accounts; case-insensitive.
    preferred_category: str = "RESIDENTIAL"

    # Domains in the shared code lookup table.
    slot_domain: str = "PRODUCT_SLOT"
    currency_domain: str = "WAREHOUSE/CURRENCY/SHORT_DISPLAY"
    customer_type_domain: str = "CUSTOMER_TYPE"
    customer_sub_type_domain: str = "CUSTOMER_SUB_TYPE"

    @classmethod
    def parse(cls, settings: Iterable[str]) -> Self:
        """The defaults, changed by texts like ``unit_grace_seconds=10``; lists take commas."""
        types = {field.name: type(field.default) for field in fields(cls)}
        overrides = {}
        for name, separator, value in (setting.partition("=") for setting in settings):
            if name not in types or not separator:
                raise ValueError(
                    f"expected NAME=VALUE with one of {', '.join(types)}, not {name}"
                )
            is_list = types[name] is tuple
            overrides[name] = types[name](
                filter(None, value.split(",")) if is_list else value
            )
        return cls(**overrides)


DEFAULT_RULES = Rules()
