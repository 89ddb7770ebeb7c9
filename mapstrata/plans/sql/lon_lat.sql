-- Select-list items: the lon and lat of the grid position in the columns x and y.
(x - 155000) / 100000 AS u,
(y - 463000) / 100000 AS v,
5.38720621 + (
    5260.52916 * u + 105.94684 * u * v + 2.45656 * u * v ^ 2 - 0.81885 * u ^ 3 + 0.05594 * u * v ^ 3
    - 0.05607 * u ^ 3 * v + 0.01199 * v - 0.00256 * u ^ 3 * v ^ 2 + 0.00128 * u * v ^ 4 + 0.00022 * v ^ 2
    - 0.00022 * u ^ 2 + 0.00026 * u ^ 5
) / 3600 AS lon,
52.15517440 + (
    3235.65389 * v - 32.58297 * u ^ 2 - 0.24750 * v ^ 2 - 0.84978 * u ^ 2 * v - 0.06550 * v ^ 3
    - 0.01709 * u ^ 2 * v ^ 2 - 0.00738 * u + 0.00530 * u ^ 4 - 0.00039 * u ^ 2 * v ^ 3 + 0.00033 * u ^ 4 * v
    - 0.00012 * u * v
) / 3600 AS lat
