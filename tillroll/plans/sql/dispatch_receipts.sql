SELECT * FROM $receipt_headers
