"""Three small synthetic CSV inputs and their manually calculated expected results."""

from pathlib import Path

# Cleaning drops the header and the last five lines. Three remaining patients were born in 1999.
PATIENTS_CSV = """\
id,name,address,born
1,Ada,1 Elm St,1999-03-14
2,Bo,2 Oak St,1999-12-31
3,Cy,3 Ash St,2000-01-01
4,,,1999-07-04
x5,Di,5 Fir St,1999-01-01
-6,Ed,6 Yew St,1999-01-01
7,Flo,"7 Bay St, Apt 2",1999-01-01
8,Gus,1999-01-01
9,Hal,9 Gum St,1999-01-01,
"""

# Prescription 10 (two medicines) is used twice on one day, so it outranks 11 (three medicines).
PRESCRIPTIONS_CSV = """\
10,100,5mg
10,101,5mg
11,100,5mg
11,102,10mg
11,102,10mg
12,103,1mg
13,100,5mg
13,101,5mg
13,102,5mg
13,103,5mg
13,104,5mg
14,105,
"""

# February has no majority (2 of 4 doctors). In March, Flu has more rows but Cold has more doctors.
DIAGNOSES_CSV = """\
1,1,2023-12-30,Flu,13
1,1,2024-01-05,Flu,10
2,2,2024-01-05,Flu,10
3,3,2024-01-09,Cold,11
1,1,2024-02-02,Flu,12
2,2,2024-02-02,Flu,12
8,3,2024-02-02,Cold,99
4,4,2024-02-20,Asthma,12
1,1,2024-03-01,Flu,12
2,1,2024-03-02,Flu,12
3,1,2024-03-03,Flu,12
4,2,2024-03-04,Cold,12
1,3,2024-03-05,Cold,12
4,1,2024-03-06,Asthma,12
"""

EXPECTED_REPORT = """\
>> [q21: 3]
>> [q22: 2024-02-02]
>> [q23: 2024-01-05]
>> [q31: 3]
>> [q32: 2024-02-02]
>> [q33: 2024-01-05]
>> [q4: 2023-12,Flu;2024-01,Flu;2024-03,Cold]
"""


def write_files(
    output_dir: Path,
    patients: str = PATIENTS_CSV,
    prescriptions: str = PRESCRIPTIONS_CSV,
    diagnoses: str = DIAGNOSES_CSV,
) -> list[str]:
    """Write the three CSV files, defaulting to the example data, and return their paths."""
    contents = {
        "patients": patients,
        "prescriptions": prescriptions,
        "diagnoses": diagnoses,
    }
    for name, content in contents.items():
        (output_dir / f"{name}.csv").write_text(content)
    return [str(output_dir / f"{name}.csv") for name in contents]
