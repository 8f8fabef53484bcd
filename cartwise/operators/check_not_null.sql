-- Raw purchase lines with a null customer.
SELECT * FROM basket_lines WHERE customer_id IS NULL
