"""A hand-sized set of raw files whose every cleansed row and report row is known.

All names, emails and phone numbers are made up for the tests.
"""

CUSTOMER_CSV = '''customer_id,first_name,last_name,email,phone
1,Ana,Reis,ana@example.com,+351-555-0101
2,Bo,"Lund, ""Jr.""",bo@example.com,0045-555-0102
3,Cy,Okafor,,234-555-0103
4,Di,NA,di@example.com,1-555-0104
5,Eli,Sato,eli@example.com,81-555-0105
'''

DESTINATION_CSV = """destination_id,destination,country,popular_season
1,Paris,France,spring
2,Bali,Indonesia,SUMMER
3,Oslo,Norway,wINTER
4,Cairo,,Autumn
5,Évora,Portugal,autumn
6,Lima,Peru,
"""

BOOKING_CSV = """row,booking_id,customer_id,booking_date,destination,number_of_passengers,cost_per_passenger
0,101,1,2023-03-04,Paris,2,100.25
1,102,2,03/04/2023,Paris,,99.49
2,103,5,13/04/2023,Bali,3,
3,104,1,2023-05-06 23:10:00,Oslo,1,200.50
4,105,2,2023-06-01,Atlantis,2,900.00
5,106,,2023-06-02,Bali,2,800.00
6,107,5,,Paris,1,50.00
7,,1,2023-06-03,Oslo,1,
8,109,2,2023-06-04,Cairo,4,
"""

EXPECTED_BOOKINGS = [
    # booking_id, customer_id, destination_id, date, cost, passengers, total
    (101, 1, 1, "2023-03-04", "100.25", 2, "200.50"),
    (102, 2, 1, "2023-03-04", "99.49", 1, "99.49"),
    (103, 5, 2, "2023-04-13", "150.38", 3, "451.13"),
    (104, 1, 3, "2023-05-06", "200.50", 1, "200.50"),
]

EXPECTED_REPORT = [
    ("Bali", 1, 451, 3),
    ("Oslo", 1, 200, 1),
    ("Paris", 2, 299, 3),
    ("Évora", 0, 0, 0),
]


def write_inputs(folder, customer=CUSTOMER_CSV, destination=DESTINATION_CSV, booking=BOOKING_CSV):
    paths = {}
    for name, text in (("customer", customer), ("destination", destination), ("booking", booking)):
        path = f"{folder}/{name}.csv"
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        paths[name] = path
    return paths
