SELECT payload_id, pos, coalesce(orders_id, 0) AS orders_id, coalesce(r.errorcode, 0) AS errorcode,
    if(r.errorcode <> 0, 18, 19) AS new_status,
    if(r.errorcode <> 0, concat('Błąd druku [', r.errorcode, ']: ', errorstr),
        concat('Wydrukowano paragon fiskalny. Numer: ', nodoc)) AS comment
FROM printer_results r
WHERE r.errorcode <> 0 OR status = 2
