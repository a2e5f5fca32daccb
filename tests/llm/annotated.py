"""Hand-annotated test sentences with PII spans delimited by « and ». All personal data is fictitious."""

ANNOTATED_TEXT = """
Please contact «John Smith» before the end of the week.
Patient: «Maria Garcia»
Signed by «Robert Miller» in the presence of two witnesses.
Yesterday «Sarah Okonkwo» presented the quarterly figures to the board.
The complaint was filed by «Luis Fernández» on Tuesday.
According to «Peter Lindqvist», the bridge will reopen in spring.
We are grateful to «Anna Kowalska» and «David Chen» for their comments.
Dear «Ingrid», thank you for your letter.
Dr. «Nakamura» will see you at half past three.
Author: «Chidi Eze»
Kind regards, «Priya Raman»
Hello, my name is «Tomasz Wieczorek» and I would like to open an account.
Frau «Brandt» wohnt seit zwei Jahren in Bremen.
Le dossier de «Claire Dubois» est complet.
The ticket has been assigned to «Wei Zhang» for review.
«Oluwaseun Adeyemi» scored twice in the second half.
She lives at «48 Orchard Road» with her two cats.
Send the parcel to «1600 Maple Avenue» by Friday.
You can reach the front desk at «(212) 555-0187» after nine.
Phone: «030 5550123»
If nobody answers, try «646-555-0142» instead.
His social security number is «900-12-3456», as far as we know.
The applicant was born on «14 March 1987» in Lyon.
Date of birth: «12.04.1975»
Please transfer the deposit to IBAN «DE00123456780000012345» this month.
Her passport number «C01X00T47» expires next year.
Write to «helpdesk[at]example[dot]com» if the link is broken.
token = "«0f3c9a7e5b1d48c2a6e0f9b37d5c1a84e2b6d0f7»"
export API_KEY = '«q7Rk2Vx9LmP4sT8wZb3Nd6Hy1Jc5Fg0A»'
Authorization: Bearer «a8F3kLq9Zx2Wm7Rt5Yp1Vb6Nc4Hd0Js8Ke3Ug»
The United Nations met in New York on Monday.
The Golden Gate Bridge opened in 1937 and is 2737 metres long.
This article is available under the Creative Commons Attribution licence.
Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 last night.
Version 3.12.1 was released on 7 December 2023.
Please contact support if the problem persists.
The book has the ISBN 978-3-16-148410-0 and 412 pages.
That is how it is. Nobody knows why.
The treaty was signed by both governments after long talks.
Call the function with two arguments and check the result.
Mount Everest rises 8849 metres above sea level.
The token is parsed before the next line is read.
Machine Learning and Data Mining are taught in the autumn term.
Order 558214 was shipped from our warehouse in South Carolina.
""".strip().splitlines()
