"""A tiny made-up competition data set (invented names, codes and cities)
whose curated tables and reports were worked out by hand."""

REGIONS_CSV = """,NOC,region,notes
0,AAA,Arden,
1,AAX,Arden,Former code
2,BBB,Borea,
3,CCC,NA,Mixed team
4,DDD,Delmar,
5,BBB,Borea,
"""

SUMMER_CSV = """,Name,Sex,Age,Team,NOC,Year,Season,City,Sport,Event,Medal
0,Ada One,F,24.0,Arden,AAA,1996,Summer,Portside,Rowing,Single,Gold
1,Ada One,F,24,Arden,AAA,1996,Summer,Portside,Rowing,Single,Gold
2,"Bo ""Ace"" Two, Jr.",M,30.0,Borea,BBB,1996,Summer,Portside,Sailing,Open,Silver
3,"Bo ""Ace"" Two, Jr.",M,34.0,Borea-2,BBB,2000,Summer,Lakeview,Sailing,Open,NA
4,Zoë Three,F,21.0,Arden,AAX,2000,Summer,Lakeview,Judo,Light,Bronze
5,Zoë Three,F,22.0,Arden,AAX,2000,Summer,Lakeview,Judo,Light,Bronze
6,,M,NA,Mixed,CCC,2004,Summer,Portside,Running,Mile,
"""

WINTER_CSV = """,NOC,Name,Sex,Team,Year,Season,City,Sport,Event,Medal,Bib
0,AAA,Ada One,F,Arden,1998,Winter,Hilltop,Skiing,Sprint,,7
1,BBB,Di Four,F,Borea,2004,Winter,Portside,Skating,Solo,Gold,8
2,BBB,Di Four,F,Borea,2006,Winter,Lakeview,Skating,Solo,,9
3,BBB,Di Four,F,Borea,2010,Winter,Northgate,Skating,Solo,Silver,10
"""

FILES = {"regions": REGIONS_CSV, "athletes_summer_games": SUMMER_CSV, "athletes_winter_games": WINTER_CSV}


def write_folder(folder: str, files: dict[str, str] = FILES) -> str:
    import os
    os.makedirs(folder, exist_ok=True)
    for stem, text in files.items():
        with open(os.path.join(folder, f"{stem}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def landing_frame(spark, files: dict[str, str] = FILES, prefix: str = "s3a://games-landing/raw/"):
    """The fixture files as rows of a landed-object listing."""
    import datetime as dt
    rows = []
    for i, (stem, text) in enumerate(files.items()):
        rows.append((i, f"{prefix}{stem}/{stem}_{i:012d}.csv",
                     dt.datetime(2026, 1, 1 + i, 12, 0, 0), len(text.encode("utf-8")), text))
    return spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp, "
                                       "size_bytes bigint, body string")
