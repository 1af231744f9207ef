-- Bronze order rows without an approval time.
SELECT * FROM order_loads WHERE order_approved_at IS NULL
