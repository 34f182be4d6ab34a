SELECT * EXCLUDE (is_shipping) FROM $order_items WHERE is_shipping
