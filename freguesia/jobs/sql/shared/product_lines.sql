SELECT * FROM (VALUES (1, 'Vale Pre Pago'), (2, 'Recarga Digital')) AS products (line_no, line_text)
