-- Each carrier's delimiter, header names, ownership and threshold.
FROM (VALUES
    ('CARRIER_A', '|', '1P', 100,
     ['LOAD_NUMBER', 'TRAILER', 'ORIGIN', 'DEST', 'PU_DATE', 'NEXT_VRID', 'DEL_DATE', 'NEXT_STOP']),
    ('CARRIER_B', ',', '3P', 10,
     ['load_ref', 'trailer_no', 'origin', 'destination', 'pickup', 'next_run', 'delivered', 'next_stop']),
    ('CARRIER_C', chr(9), '3P', 10,
     ['Load', 'Equipment', 'From', 'To', 'Picked Up', 'Next Leg', 'Dropped', 'Via']),
    ('CARRIER_D', ',', '1P', 50,
     ['ShipRef', 'Unit', 'OrigSite', 'DestSite', 'PickupTs', 'NextMove', 'DeliveryTs', 'NextSite'])
) formats(carrier_code, delimiter, ownership, threshold, names)
