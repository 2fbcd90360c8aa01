"""Validation rules for each document type in version 1 of the Transparency in Coverage schemas.

Ingestion is far more lenient. These rules are used to report schema violations to the insurer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, TOC


@dataclass(frozen=True)
class Rule:
    """Constraints on a JSON value, with rules for nested values in ``fields`` or ``element``."""

    json_type: str
    required: bool = True
    pattern: str | None = None
    is_date: bool = False
    positive: bool = False
    unique: bool = False
    non_empty: bool = False
    fields: Mapping[str, Rule] = field(default_factory=dict)
    element: Rule | None = None
    # The object must contain at least one of these keys.
    any_of: tuple[str, ...] = ()
    # Conditional requirement (key, value, required_key): if key equals value, required_key must be present.
    implies: tuple[str, str, str] | None = None

    def by_path(
        self, path: str = "", depth: int = 0
    ) -> Iterator[tuple[str, int, Rule]]:
        yield path, depth, self
        for key, rule in self.fields.items():
            yield from rule.by_path(f"{path}.{key}" if depth else key, depth + 1)
        if self.element is not None:
            yield from self.element.by_path(f"{path}[]", depth + 1)


def _object_rule(
    any_of: tuple[str, ...] = (),
    implies: tuple[str, str, str] | None = None,
    **fields: Rule,
) -> Rule:
    return Rule("object", fields=fields, any_of=any_of, implies=implies)


def _array_rule(element: Rule, non_empty: bool = True) -> Rule:
    return Rule(
        "array",
        element=element,
        non_empty=non_empty,
        unique=element.json_type != "object",
    )


def _enum_rule(*values: str) -> Rule:
    return Rule("string", pattern="|".join(map(re.escape, values)))


def _optional(rule: Rule) -> Rule:
    return replace(rule, required=False)


_TEXT = Rule("string", pattern="(?s).+")
_DATE = Rule("string", pattern="[0-9]{4}-[0-9]{2}-[0-9]{2}", is_date=True)
_URL = Rule("string", pattern=r"https://\p{Graph}+")
_INTEGER = Rule("number", pattern="-?[0-9]+")
_AMOUNT = Rule("number", positive=True)

_PLAN_ID_TYPE = _enum_rule("EIN", "HIOS", "ein", "hios")
_MARKET_TYPE = _enum_rule("group", "individual")
_BILLING_CLASS = _enum_rule("professional", "institutional", "both")
_CODE_TYPE = _enum_rule(
    *"CPT NDC HCPCS RC ICD MS-DRG R-DRG S-DRG APS-DRG AP-DRG APR-DRG APC LOCAL EAPG HIPPS CDT CSTM-ALL".split()
)
_SERVICE_CODES = _optional(
    _array_rule(Rule("string", pattern="[0-9]{2}|CSTM-00"), non_empty=False)
)
_SERVICE_CODES_IF_PROFESSIONAL = ("billing_class", "professional", "service_code")
_MODIFIERS = _optional(_array_rule(_TEXT, non_empty=False))
_NPIS = _array_rule(Rule("number", pattern="0|[0-9]{10}"))
_TIN = _object_rule(
    type=_enum_rule("ein", "npi"),
    value=Rule("string", pattern="[0-9]{2}-?[0-9]{7}|[0-9]{10}"),
)
_PROVIDER_GROUPS = _optional(_array_rule(_object_rule(npi=_NPIS, tin=_TIN)))
_FILE = _object_rule(description=_TEXT, location=_URL)

_ENTITY = {"reporting_entity_name": _TEXT, "reporting_entity_type": _TEXT}
_PLAN = {
    "plan_name": _TEXT,
    "plan_id_type": _PLAN_ID_TYPE,
    "plan_id": _TEXT,
    "plan_market_type": _MARKET_TYPE,
}
_CODE = {
    "billing_code_type": _CODE_TYPE,
    "billing_code_type_version": _TEXT,
    "billing_code": _TEXT,
    "description": _TEXT,
}
_PRICE_FILE = {
    **_ENTITY,
    **{key: _optional(rule) for key, rule in _PLAN.items()},
    "last_updated_on": _DATE,
    "version": _TEXT,
}

_REPORTING_STRUCTURE = _object_rule(
    any_of=("in_network_files", "allowed_amount_file"),
    reporting_plans=_array_rule(_object_rule(**_PLAN)),
    in_network_files=_optional(_array_rule(_FILE)),
    allowed_amount_file=_optional(_FILE),
)

_PROVIDER_REFERENCE = _object_rule(
    any_of=("provider_groups", "location"),
    provider_group_id=_INTEGER,
    provider_groups=_PROVIDER_GROUPS,
    location=_optional(_URL),
)
_NEGOTIATED_PRICE = _object_rule(
    implies=_SERVICE_CODES_IF_PROFESSIONAL,
    negotiated_type=_enum_rule(
        "negotiated", "derived", "fee schedule", "percentage", "per diem"
    ),
    negotiated_rate=_AMOUNT,
    expiration_date=_DATE,
    billing_class=_BILLING_CLASS,
    service_code=_SERVICE_CODES,
    billing_code_modifier=_MODIFIERS,
    additional_information=Rule("string", required=False),
)
_NEGOTIATED_RATE = _object_rule(
    any_of=("provider_references", "provider_groups"),
    negotiated_prices=_array_rule(_NEGOTIATED_PRICE),
    provider_references=_optional(_array_rule(_INTEGER)),
    provider_groups=_PROVIDER_GROUPS,
)
_IN_NETWORK_ITEM = _object_rule(
    **_CODE,
    name=_TEXT,
    negotiation_arrangement=_enum_rule("ffs", "bundle", "capitation"),
    negotiated_rates=_array_rule(_NEGOTIATED_RATE),
    bundled_codes=_optional(_array_rule(_object_rule(**_CODE))),
    covered_services=_optional(_array_rule(_object_rule(**_CODE))),
)

_PAYMENT = _object_rule(
    allowed_amount=_AMOUNT,
    billing_code_modifier=_MODIFIERS,
    providers=_array_rule(_object_rule(billed_charge=_AMOUNT, npi=_NPIS)),
)
_ALLOWED_AMOUNT = _object_rule(
    implies=_SERVICE_CODES_IF_PROFESSIONAL,
    tin=_TIN,
    billing_class=_BILLING_CLASS,
    service_code=_SERVICE_CODES,
    payments=_array_rule(_PAYMENT),
)
_OUT_OF_NETWORK_ITEM = _object_rule(
    **_CODE, name=_TEXT, allowed_amounts=_array_rule(_ALLOWED_AMOUNT)
)

PUBLISHED_RULES = {
    TOC: _object_rule(
        **_ENTITY,
        version=_optional(_TEXT),
        reporting_structure=_array_rule(_REPORTING_STRUCTURE, non_empty=False),
    ),
    IN_NETWORK: _object_rule(
        **_PRICE_FILE,
        provider_references=_optional(
            _array_rule(_PROVIDER_REFERENCE, non_empty=False)
        ),
        in_network=_array_rule(_IN_NETWORK_ITEM, non_empty=False),
    ),
    ALLOWED_AMOUNTS: _object_rule(
        **_PRICE_FILE, out_of_network=_array_rule(_OUT_OF_NETWORK_ITEM, non_empty=False)
    ),
}
