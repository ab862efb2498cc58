-- Every order line, with the business values under which it is staged.
SELECT *, {
    excluded_line_types: ['DISCOUNT', 'DISCOUNTAMEND', 'PPVADD'],
    excluded_actions: ['MO'],
    excluded_product_types: ['DTV PV BONUS', 'TALK USAGE'],
    override_slots: ['type_73', 'type_74'],
    exempt_actions: ['INDIRECT', 'VISITEXIST', 'UK'],
    unit_grace_seconds: 3,
    subscription_tolerance_seconds: 3
} AS rules
FROM order_line
